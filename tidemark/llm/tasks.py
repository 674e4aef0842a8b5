"""Utilities for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target size of each processed slice, in bytes for text or elements for lists.
_SLICE_SIZE = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_CACHE_KEY_LENGTH = 32


class _PickleByValue:
    """Unpickles as the wrapped object, even where that object's module cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Otherwise, several copies of a default-sized batch are held in memory outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_SIZE)


def batch_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to a few megabytes of whole values at a time."""
    limit_arrow_batch_size(spark)
    broadcast_function = broadcast_model(spark, function)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_function.value, slice_by_size(batch))
            _release_memory()

    return F.arrow_udf(apply, return_type)


def _release_memory() -> None:
    """Release unused Arrow pool memory so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(values: pa.Array) -> Iterator[pa.Array]:
    """Yield similarly sized slices of a string, list or struct array, never splitting a value."""
    sizes = _sizes(values)
    for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // _SLICE_SIZE)):
        yield values[start:end]


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    get_lengths = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return get_lengths(values).fill_null(0).to_numpy().astype(np.int64)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of equal keys in each sorted batch, to stream groups."""
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in key_columns]
        for start, end in pairwise(run_bounds(*columns)):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to offsets, including the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def python_values(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Bounded cache for the per-word results of a batch function. Only short words are cached.

    When full, it evicts the newer half, because the words seen first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[list], Iterable], capacity: int = 500_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict = {}

    def __call__(self, words: list) -> list:
        results = list(map(self._known.get, words))
        misses = [index for index, result in enumerate(results) if result is None]
        if not misses:
            return results
        if len(self._known) + len(misses) > self._capacity:
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        new_words = [words[index] for index in misses]
        for index, word, result in zip(
            misses, new_words, self._compute(new_words), strict=True
        ):
            results[index] = result
            if len(word) <= _MAX_CACHE_KEY_LENGTH:
                self._known[word] = result
        return results
