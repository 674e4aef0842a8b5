"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is split into as many full-length sequences as possible, plus one remainder piece. The
cutting-stock solver only needs a histogram of the piece lengths. Pieces are then assigned to the
resulting patterns by their rank in a distributed sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.llm.chunks import ChunkedEncoder, LibraryEncoder, load_tokenizer
from tidemark.llm.cutting_stock import plan_bins, size_classes
from tidemark.llm.tasks import batch_udf, lengths_to_offsets, python_values
from tidemark.operators.frames import with_row_number
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

_CHUNK_CACHE_SIZE = 200_000

# A run maps consecutively ranked pieces to slots in the concatenated sequences. Pieces are placed
# in contiguous groups of ``together``, starting at ``first_slot`` and advancing by ``stride``.
_RUN_SCHEMA = "size long, first_rank long, pieces long, first_slot long, together long, stride long"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Lengths are rounded up to at most ``size_classes`` distinct sizes. Pieces left over after
    rounding the patterns, or whose pattern would fill less than ``min_fill`` of a sequence, are
    concatenated instead and split again at sequence boundaries.
    """

    capacity: int = 2048
    size_classes: int = 128
    min_fill: float = 0.95


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text without truncation, append ``end_id``, and pack every token exactly once.

    Returns one row per piece: the document's id and ``doc_tokens``; the piece's ``start``,
    ``length`` and ``ids``; and its ``sequence_id`` and ``offset``, with no gaps between pieces.
    A null or empty text produces only ``end_id``. Every row is treated as a document, even with a
    null or duplicate id. Pieces of equal length are placed in id order. Other columns are ignored,
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    # Store token ids as bytes until they are packed, using the narrowest dtype that fits.
    token_dtype = np.min_scalar_type(max(*tokenizer.get_vocab().values(), end_id))
    encoder = ChunkedEncoder(LibraryEncoder(tokenizer), _CHUNK_CACHE_SIZE)
    encode_udf = batch_udf(
        spark, partial(_encode_to_binary, encoder, end_id, token_dtype), "binary"
    )
    tokenised = materialize(
        docs.select(
            column_named(id_column).alias("id"),
            encode_udf(column_named(text_column).cast("string")).alias("tokens"),
        ).select("id", "tokens", F.monotonically_increasing_id().alias("row"))
    )
    token_count = F.floor(F.length("tokens") / token_dtype.itemsize).alias("doc_tokens")
    spans = assign_to_sequences(
        materialize(tokenised.select("id", "row", token_count)), packing
    ).drop("id")
    piece_bytes = F.substring(
        "tokens",
        F.col("start") * token_dtype.itemsize + 1,
        F.col("length") * token_dtype.itemsize,
    )
    unpack_udf = batch_udf(spark, partial(_unpack_token_ids, token_dtype), "array<int>")
    return tokenised.join(spans.hint("shuffle_hash"), "row").select(
        F.col("id").alias(id_column),
        "doc_tokens",
        "start",
        "length",
        unpack_udf(piece_bytes).alias("ids"),
        "sequence_id",
        "offset",
    )


def assign_to_sequences(
    lengths: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence.

    The input only needs ``id``, a unique ``row`` and ``doc_tokens``. Returns one row per piece,
    with ``start``, ``length``, ``sequence_id`` and ``offset``. Sequences are numbered from 0.
    """
    capacity = packing.capacity
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    pieces = (
        lengths.filter(F.col("doc_tokens") > 0)
        .select("id", "row", "doc_tokens", F.explode(starts).alias("start"))
        .withColumn(
            "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    sizes, demand = size_classes(histogram, packing.size_classes)
    runs = create_local_relation(
        lengths.sparkSession, _allocate_runs(sizes, demand, packing), _RUN_SCHEMA
    )
    distinct_lengths = np.flatnonzero(histogram)
    length_size_pairs = zip(
        distinct_lengths.tolist(),
        sizes[np.searchsorted(sizes, distinct_lengths)].tolist(),
    )
    size_lookup = create_local_relation(
        lengths.sparkSession, length_size_pairs, "length long, size long"
    )

    index_in_run = F.col("position") - 1 - F.col("first_rank")
    slot = F.expr("first_slot + nth DIV together * stride + nth % together * size")
    sequence_window = Window.partitionBy("sequence_id").orderBy("slot")
    return (
        with_row_number(pieces, "length", "id", "row", "start")
        .join(F.broadcast(size_lookup), "length")
        .join(F.broadcast(runs), "size")
        .filter((index_in_run >= 0) & (index_in_run < F.col("pieces")))
        .withColumn("nth", index_in_run)
        .withColumn("slot", slot)
        .select(
            "id", "row", "doc_tokens", F.inline(_split_at_sequence_boundary(capacity))
        )
        .filter(F.col("length") > 0)
        .withColumn("sequence_id", F.expr(f"slot DIV {capacity:d}"))
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .drop("slot")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``sequence_id``, ``ids`` and ``piece_lengths``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    length = F.col("length")
    padding = (
        F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.concat(
                F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), padding)
            ).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _allocate_runs(
    sizes: np.ndarray, demand: np.ndarray, packing: PackingConfig
) -> Iterator[list[int]]:
    """Allocate each size class's ranks to the patterns, then to the concatenated remainder."""
    if not len(sizes):
        return
    capacity = packing.capacity
    plan = plan_bins(sizes, demand, capacity, packing.min_fill)
    next_rank = lengths_to_offsets(demand)[:-1]
    first_slot = 0
    # Treat the remaining pieces as a final pattern with a single bin of unbounded length.
    for pattern, num_bins in [*zip(plan.patterns, plan.bins), (plan.left_over, 1)]:
        slots = first_slot + lengths_to_offsets(pattern * sizes)
        for i in np.flatnonzero(pattern):
            run = sizes[i], next_rank[i], pattern[i] * num_bins, slots[i], pattern[i]
            yield [*map(int, run), capacity]
        next_rank += pattern * num_bins
        first_slot += num_bins * capacity


def _split_at_sequence_boundary(capacity: int) -> Column:
    """Split a piece into the part that fits its sequence and the (usually empty) overflow."""
    head_length = F.least("length", capacity - F.col("slot") % capacity)

    def build_span(offset: Column | int, length: Column) -> Column:
        shifted_columns = [
            (F.col(name) + offset).alias(name) for name in ("slot", "start")
        ]
        return F.struct(*shifted_columns, length.alias("length"))

    return F.array(
        build_span(0, head_length),
        build_span(head_length, F.col("length") - head_length),
    )


def _encode_to_binary(
    encoder: ChunkedEncoder, end_id: int, stored: np.dtype, texts: pa.Array
) -> pa.Array:
    token_lists = encoder(texts)
    offsets = token_lists.offsets.to_numpy()
    ids = np.insert(token_lists.values.to_numpy().astype(stored), offsets[1:], end_id)
    byte_offsets = ((offsets + np.arange(len(offsets))) * stored.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _unpack_token_ids(stored: np.dtype, tokens: pa.Array) -> pa.Array:
    ids = np.frombuffer(b"".join(python_values(tokens)), stored).astype(np.int32)
    lengths = pc.binary_length(tokens).to_numpy() // stored.itemsize
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
