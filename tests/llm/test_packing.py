from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, words
from tidemark.llm.chunks import load_tokenizer, tokenizer_path
from tidemark.llm.cutting_stock import plan_bins, size_classes, solve_relaxation
from tidemark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from tidemark.llm.plans import PACKING_TOKENIZER
from tidemark.sources.literals import create_local_relation

RNG = np.random.default_rng(0)


def assert_contiguous_and_get_totals(
    pieces, group_column: str, offset_column: str
) -> dict:
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            piece[offset_column] == totals[piece[group_column]] and piece["length"] > 0
        )
        totals[piece[group_column]] += piece["length"]
    return totals


def test_lp_relaxation_reaches_known_optimum():
    # The cutting-stock example in Chvátal's "Linear Programming" has an optimum of 452.25 rolls.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, bins = solve_relaxation(sizes, demand, 100)
    assert bins.sum() == pytest.approx(452.25, rel=1e-3)
    assert bins @ patterns == pytest.approx(demand, abs=1e-3)
    assert (patterns @ sizes <= 100).all()


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 200), st.integers(1, 5) | st.integers(1, 10**11), min_size=1
    )
)
def test_bin_plan_accounts_for_all_demand_within_capacity(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = plan_bins(sizes, demand, capacity=200, min_fill=0)
    assert (plan.patterns @ sizes <= 200).all() and (plan.left_over >= 0).all()
    assert (plan.bins @ plan.patterns + plan.left_over == demand).all()
    assert plan.left_over @ sizes <= 200 * len(sizes)


def test_frequent_length_gets_dedicated_size_class():
    histogram = np.array([0, *[1] * 100])
    histogram[37] = 1000
    sizes, demand = size_classes(histogram, 5)
    assert (
        len(sizes) == 5 and {37, 100} <= set(sizes) and demand.sum() == histogram.sum()
    )


@pytest.mark.parametrize(
    ("lengths", "most_cut_again"),
    [
        (RNG.lognormal(6.5, 1, 4000).astype(int) + 1, 0.02),
        (RNG.integers(1, 9, 4000), 0.02),
        (np.array([2048, 4096, 1024, 1024, 0]), 0),
        (np.full(300, 1100), 0.6),
    ],
)
def test_assigns_every_token_once_with_bounded_padding(spark, lengths, most_cut_again):
    rows = [(0, row, length) for row, length in enumerate(lengths.tolist())]
    pieces = assign_to_sequences(
        create_local_relation(spark, rows, "id long, row long, doc_tokens long")
    ).collect()
    assert assert_contiguous_and_get_totals(pieces, "row", "start") == {
        row: n for _, row, n in rows if n
    }
    seq_lengths = assert_contiguous_and_get_totals(pieces, "sequence_id", "offset")
    assert max(seq_lengths.values()) <= 2048 and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= 1.015 * lengths.sum() / 2048 + 1
    assert len(pieces) - np.ceil(lengths / 2048).sum() <= most_cut_again * len(lengths)


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(words(20_000, 0))]
    docs = make_texts_df(spark, texts).withColumns(
        dict.fromkeys(["id", "row", "ids"], F.lit("x"))
    )
    path = tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(
        docs, path, end_id=1, packing=PackingConfig(capacity=256)
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, -1, 256).collect()
    }
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        ids_by_doc[piece.doc_id] += sequences[piece.sequence_id].ids[piece.offset :][
            : piece.length
        ]
    tokenizer = load_tokenizer(path)
    assert ids_by_doc == {
        i: [*tokenizer.encode(text or "").ids, 1] for i, text in enumerate(texts)
    }
    for sequence in sequences.values():
        n_tokens = sum(sequence.piece_lengths)
        assert sequence.ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [-1] * (256 - n_tokens)
        )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = create_local_relation(
        spark, [(5, "a"), (5, "a"), (None, "b c d")], "doc_id long, text string"
    )
    path = tokenizer_path(PACKING_TOKENIZER)
    [sequence] = assemble_sequences(
        pack_documents(docs, path, end_id=70_000), pad_id=0
    ).collect()
    assert sequence.ids == [64, 70_000, 64, 70_000, 65, 269, 288, 70_000]
    assert pack_documents(docs.limit(0), path, end_id=1).collect() == []
