"""Predefined pipelines for the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
Tokenizer files are loaded from ``TOKENIZER_DIR``. Each ``*_SQL`` constant is the DuckDB equivalent
of the plan above it, and the tests compare their results.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_and_decode
from tidemark.llm.chunks import tokenizer_path
from tidemark.llm.embedding_dedup import embedding_duplicates
from tidemark.llm.language import LanguageProfiles
from tidemark.llm.licenses import LicenseClassifier
from tidemark.llm.line_dedup import BOILERPLATE_RATIO, MIN_PAGES, strip_boilerplate
from tidemark.llm.near_dedup import duplicate_classes
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import pack_documents
from tidemark.llm.page_archive import describe_archived_pages, build_page_records
from tidemark.llm.tasks import batch_udf, lengths_to_offsets
from tidemark.llm.toxicity import ToxicityModel
from tidemark.llm.warc import read_warc, write_warc
from tidemark.plans.warehouse import RUN_TIME, read
from tidemark.sources.workspace import new_folder_path

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is a multiple of 20."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read(spark, data_dir, "documents")
    return LicenseClassifier.fit(docs).scan(docs)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC files in shared storage, then read back and describe them."""
    archive_dir = new_folder_path(spark, "archives")
    write_warc(
        build_page_records(read(spark, data_dir, "pages"), RUN_TIME), archive_dir
    )
    records = read_warc(
        spark, archive_dir, where=F.col("record_type").isin("response", "revisit")
    )
    return describe_archived_pages(records).drop("html")


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its duplicate cluster."""
    return embedding_duplicates(read(spark, data_dir, "embeddings"), threshold=0.95)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the removed lines."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return strip_boilerplate(docs, host="source", count_column="removed_lines")


BOILERPLATE_REMOVAL_SQL = rf"""
WITH split AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS content FROM split
), totals AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place, count(DISTINCT doc_id) OVER same AS pages,
           content <> '' AND pages >= {MIN_PAGES} AND pages / total > {BOILERPLATE_RATIO} AS dropped
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
    WINDOW same AS (PARTITION BY lines.source, content)
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(removed, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return duplicate_classes(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizer output."""
    docs = encode_and_decode(
        read(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    return packing_manifest(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    profiles = LanguageProfiles.fit(docs.filter("NOT held_out"))
    return profiles.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return one row per chunk, with a CRC-32 in place of its token ids."""
    chunks_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    checksum = batch_udf(docs.sparkSession, _checksums, "long")("ids").alias(
        "ids_crc32"
    )
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _checksums(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
