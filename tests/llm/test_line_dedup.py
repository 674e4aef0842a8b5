import pytest
from pyspark.sql import functions as F

from tidemark.llm import groups
from tidemark.llm.line_dedup import extract_host, strip_boilerplate
from tidemark.sources.literals import create_local_relation

PAGE_SCHEMA = "doc_id long, source string, text string"


def run_strip_boilerplate(spark, pages, **options) -> list[tuple]:
    df = create_local_relation(
        spark, [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    result = strip_boilerplate(df, count_column="removed", **options)
    return [(row.text, row.removed) for row in result.orderBy("doc_id").collect()]


@pytest.mark.parametrize("most_rows", [0, groups.MOST_ROWS_TO_BROADCAST])
def test_removes_lines_by_per_host_document_frequency(spark, monkeypatch, most_rows):
    monkeypatch.setattr(groups, "MOST_ROWS_TO_BROADCAST", most_rows)
    small_site = [
        ("a", "menu\none\n\nhalf"),
        ("a", " menu\r\n\nhalf\nmenu"),
        ("a", "menu"),
        ("a", None),
    ]
    large_site = [("b", "menu\n" * 9)] * 3 + [("b", "")] * 4
    null_host_pages = [(None, "cookies\nx"), (None, "y\ncookies")]
    assert run_strip_boilerplate(
        spark, small_site + large_site + null_host_pages, ratio=0.5, min_pages=2
    ) == [
        *[("one\n\nhalf", 1), ("\nhalf", 2), ("", 1), (None, 0)],
        *[(text, 0) for _, text in large_site],
        *[("x", 1), ("y", 1)],
    ]


def test_site_below_min_pages_is_unchanged(spark):
    assert run_strip_boilerplate(spark, [("a", "home")] * 4) == [("home", 0)] * 4


def test_long_pages_are_processed_without_truncation(spark):
    boilerplate = "\n".join(map(str, range(40_000)))
    pages = [("a", f"{boilerplate}\nown {page}\nfooter") for page in range(5)]
    assert run_strip_boilerplate(spark, pages) == [
        (f"own {page}", 40_001) for page in range(5)
    ]


def test_handles_url_hosts_and_column_name_collisions(spark):
    urls = ["http://WWW.Site.example/a", "https://site.example:80/b?c", "no url", None]
    pages = create_local_relation(
        spark, [(None, url, "menu\nx" * 2) for url in urls], PAGE_SCHEMA
    ).withColumns(dict.fromkeys(["site", "page", "lines", "a.b"], F.lit(7)))
    assert [row[0] for row in pages.select(extract_host("source")).collect()] == [
        *["site.example"] * 2,
        *[None] * 2,
    ]
    result = strip_boilerplate(pages, extract_host("source"), min_pages=2)
    assert result.collect() == pages.withColumn("text", F.lit("")).collect()
    assert strip_boilerplate(pages.limit(0)).count() == 0
