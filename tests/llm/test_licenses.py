import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, words
from tidemark.llm.licenses import LicenseClassifier

# Synthetic paragraphs that are not in the classifier's training data.
UNSEEN_NOTICES = {
    "Our code comes under the MIT licence, enjoy!": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may share it under the GNU Lesser\n * General Public License, v2.1.": "LGPL",
    "Distributed under the GNU Affero General Public License v3.": "AGPL",
    "Made available under the GNU General Public License (version 2).": "GPL",
    "Photo by A. Person, licensed CC BY-SA 4.0": "CC-BY-SA",
    "Text is shared under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "The data set is licensed CC BY 4.0.": "CC-BY",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This font is licensed under the Wobble Open Font License.": "unknown",
    "Released under the Frobnic License, Version 2.0.": "unknown",
    "My brother studied physics at MIT.": "none",
    "The general public may reserve seats.": "none",
    "We released version 2.0 on Monday.": "none",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.fit(make_texts_df(spark, []))


def test_classifies_unseen_paragraphs_by_license_family(spark, classifier):
    actual = sorted(
        classifier.scan(make_texts_df(spark, list(UNSEEN_NOTICES))).collect()
    )
    assert dict(zip(UNSEEN_NOTICES, (row.license for row in actual))) == UNSEEN_NOTICES


def test_finds_notices_anywhere_in_long_documents(spark, classifier):
    filler = ".\n".join(words(30_000, 0))
    text = f"Released under the MIT License.\n{filler}.\nLicensed under CC BY 4.0.\n\n{filler}"
    docs = make_texts_df(
        spark, [text, " ".join(words(100_000, 1)) + " All rights reserved."]
    )
    actual = (
        classifier.find_notices(docs).select("doc_id", "paragraph", "license").collect()
    )
    assert sorted(actual) == [
        (0, 0, "MIT"),
        (0, 30_001, "CC-BY"),
        (1, 0, "proprietary"),
    ]


def test_scan_handles_edge_cases(spark, classifier):
    docs = make_texts_df(
        spark, ["License: MIT.\nAll rights reserved.", *EDGE_CASE_TEXTS]
    )
    docs = docs.union(docs).withColumns(
        dict.fromkeys(["id", "license", "gram"], F.lit(1))
    )
    licensed_row, *edge_case_rows = sorted(classifier.scan(docs).collect())
    assert (licensed_row.licenses, licensed_row.n_notices) == (
        ["MIT", "proprietary"],
        2,
    )
    assert edge_case_rows == [
        (i + 1, "none", [], 0, None) for i in range(len(EDGE_CASE_TEXTS))
    ]
    assert classifier.scan(docs.limit(0)).collect() == []


def test_scan_plan_has_no_python_operators(spark, classifier, capsys):
    classifier.scan(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "UDF", "RDD"))
