"""Utilities for processing Arrow text batches as flat arrays of bytes, characters or words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from panelcast.llm.support.arrays import lengths_to_bounds, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches the seed of Spark's `xxhash64`, so a string hashes to the same value in Python and SQL.
HASH_SEED = 42

# Kernels use up to tens of bytes of memory per byte of text, so input is processed in chunks of this size.
CHUNK_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


class TokenizedBatch(NamedTuple):
    """A batch of tokenized texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `size`-word window within a text, and the number of windows per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words of each non-empty span with single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.values)], self.values)
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = lengths_to_bounds(pc.binary_length(self.values).to_numpy() + 1)
        return [
            joined[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[ends] - 1).tolist()
            )
        ]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
    """Tokenize texts into maximal runs of non-separator bytes. A null text yields no words."""
    data, bounds = to_flat_bytes(texts)
    starts, ends = find_word_boundaries(data, bounds, separators)
    return TokenizedBatch(
        from_flat_bytes(data.translate(None, separators), ends - starts),
        np.searchsorted(starts, bounds),
    )


def find_word_boundaries(
    data: bytes, bounds: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in concatenated texts."""
    in_word = np.frombuffer(
        b"\0"
        + data.translate(bytes(code not in separators for code in range(256)))
        + b"\0",
        bool,
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def to_flat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_flat_bytes(data: bytes, lengths: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(lengths_to_bounds(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_bounds(np.fromiter(map(len, texts), int))


def hash_strings(strings: list[bytes] | np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64, len(strings)
    )


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of strings or lists into evenly sized row slices of up to about `size` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    bounds = lengths_to_bounds(length_fn(values).fill_null(0).to_numpy() + 1)
    split_points = np.searchsorted(
        bounds, np.linspace(0, bounds[-1], -(-bounds[-1] // size) + 1)
    )
    return (
        slice(start, end)
        for start, end in pairwise(split_points.tolist())
        if start < end
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Merge or split batches so that each has up to about `size` bytes in `column`."""
    buffered, buffered_bytes = [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], size)
    ):
        if buffered and buffered_bytes + chunk[column].nbytes > size:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(chunk)
        buffered_bytes += chunk[column].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_text_batches(
    df: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` over text rows, using small batches and releasing unused memory after each task."""

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` in chunks, sized by its first argument, and streams the results."""

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(columns[0], size):
                yield kernel(*(column[row_slice] for column in columns))
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic, or the optimizer copies the UDF into any filter on its result and evaluates it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    A task holds about four copies of a batch off-heap, so Spark's 64 MB default can exhaust a small executor's memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory. Python workers are reused, so the Arrow and NumPy allocators would each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
