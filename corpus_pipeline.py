"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes all of ``docs``. ``sf_dir`` is
the directory with the ``documents`` and ``labels`` tables used to train its classifier, if any.
Every stage except the last preserves the input columns, including any extra ones.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import LanguageProfiles
from tidemark.llm.line_dedup import strip_boilerplate
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.plans import packing_manifest
from tidemark.llm.toxicity import ToxicityModel
from tidemark.plans.warehouse import read
from tidemark.sources.workspace import new_folder_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    return LanguageProfiles.fit(read(spark, sf_dir, "documents")).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher. Null and empty texts are kept."""
    model = ToxicityModel.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return model.keep(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate from the text and update ``n_chars``. No rows are dropped."""
    return strip_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Blank texts count as duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return one row per document piece."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    output_dir = new_folder_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
