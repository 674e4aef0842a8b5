import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import groups
from tidemark.llm.components import connected_components
from tidemark.llm.tasks import WordCache
from tidemark.sources.literals import create_local_relation


@pytest.mark.parametrize("most_rows", [0, groups.MOST_ROWS_TO_BROADCAST])
def test_merges_chain_and_star_components_across_tasks(spark, monkeypatch, most_rows):
    monkeypatch.setattr(groups, "MOST_ROWS_TO_BROADCAST", most_rows)
    chain = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1200)),
        (77, 77),
    ]
    edges_df = create_local_relation(spark, edges + edges[:5], "hub long, node long")
    actual = connected_components(edges_df, links_per_task=40).collect()
    expected = dict.fromkeys(chain, -40) | dict.fromkeys(range(1000, 1200), 1000)
    assert sorted(actual) == sorted(expected.items())


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(
            create_local_relation(spark, [], "hub long, node long")
        ).count()
        == 0
    )


def test_group_totals_are_added_to_every_row_of_large_group(spark):
    df = spark.range(900).withColumn("key", F.greatest("id", F.lit(897)))
    totals_df = groups.with_group_totals(
        df, "key", "id", F.col("n") > 1, n=F.count("*")
    )
    assert totals_df.groupBy("key", "n").count().collect() == [(897, 898, 898)]


def test_word_cache_returns_correct_values_when_full():
    length_cache = WordCache(lambda words: map(len, words), capacity=4)
    for batch in (
        ["a", "bb", "ccc"],
        ["dddd", "eeeee", "a"],
        ["x" * 99, "", "ccc", "ccc"],
    ):
        assert length_cache(batch) == list(map(len, batch))
