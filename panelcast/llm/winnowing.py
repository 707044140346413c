"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

Every n-gram of `gram` characters gets a rolling hash, and the minimum of every `window` consecutive hashes is selected
as a *fingerprint entry*, with its position. The selection depends only on the window's content. Two texts that share a
passage of `gram + window - 1` characters therefore share an entry within it, at any offset, and the positions locate it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from panelcast.cluster import materialize
from panelcast.llm.support.arrays import SpanHasher, mix_hash, concat_ranges, run_bounds
from panelcast.llm.support.documents import (
    DOCUMENT_KEY_COLUMNS,
    expand_struct,
    annotate_rows,
    document_key,
    select_keyed_texts,
    null_to_empty_array,
)
from panelcast.llm.support.text import chunked_udf, to_code_points, to_struct_array
from panelcast.operators.joins import lookup_join

FINGERPRINT_SCHEMA = "array<struct<position: int, hash: long>>"

# The low bits of each 64-bit word are reserved for the hash's offset within the window.
_POSITION_BITS = 8
HASH_BITS = 64 - _POSITION_BITS
MAX_WINDOW = 1 << _POSITION_BITS

# Outside the Unicode range, so it cannot collide with a real character.
_PADDING = 0x110000

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class Winnowing:
    """Winnowing fingerprinter. Ignores matches under `gram` characters; selects about 2 in `window + 1` positions."""

    gram: int = 16
    window: int = 25

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"gram must be positive, and window from 1 to {MAX_WINDOW}"
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: shared passages of at least this many characters are always detected."""
        return self.gram + self.window - 1

    def add_fingerprints(
        self, docs: DataFrame, columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add `fingerprint`, the ordered entries for `text`, or one column per output-to-input pair in `columns`.

        Texts are not normalised, and positions are zero-based code point offsets. Ties within a window go to the
        rightmost hash, so a long run of one character gets an entry at every position. A null or empty text has no
        entries, and any other text below the guarantee threshold has one. Requires no shuffle.
        """
        columns = columns or {"fingerprint": "text"}

        def fingerprint_columns(*texts: pa.Array) -> pa.StructArray:
            return to_struct_array(
                **{name: self.marks(column) for name, column in zip(columns, texts)}
            )

        fingerprint_udf = chunked_udf(
            fingerprint_columns,
            ", ".join(f"`{name}` {FINGERPRINT_SCHEMA}" for name in columns),
            _CHUNK_BYTES,
        )
        return expand_struct(
            docs, fingerprint_udf(*map(make_valid_utf8, columns.values()))
        )

    def trace_marks(self, docs: DataFrame) -> DataFrame:
        """Add `borrowed`: the `position` of each fingerprint entry that also occurs in an earlier document.

        `source_id` and `source_position` identify its first occurrence. Every passage shared with an earlier document
        that meets the guarantee threshold gets at least one match. However many documents share a hash, each is
        linked only to the first.
        """
        entries = materialize(
            self.add_fingerprints(select_keyed_texts(docs)).select(
                *DOCUMENT_KEY_COLUMNS, inline("fingerprint")
            )
        )
        location = struct(*DOCUMENT_KEY_COLUMNS, "position")
        document = struct(*DOCUMENT_KEY_COLUMNS)
        occurrences = entries.groupBy("hash").agg(
            F.min(location).alias("first"), F.max(document).alias("last")
        )
        first_document = col("first").dropFields("position")
        shared_hashes = materialize(
            occurrences.where(first_document != col("last")).drop("last")
        )
        source_columns = col("first.doc_id").alias("source_id"), col(
            "first.position"
        ).alias("source_position")
        matches = (
            lookup_join(entries, shared_hashes, ["hash"])
            .where(document != first_document)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(
                sort_array(collect_set(struct("position", *source_columns))).alias(
                    "borrowed"
                )
            )
        )
        return annotate_rows(
            docs,
            matches,
            document_key(),
            lambda matched: struct(
                null_to_empty_array(matched["borrowed"]).alias("borrowed")
            ),
            True,
        )

    def marks(self, texts: pa.Array) -> pa.ListArray:
        """Fingerprint a batch of texts. Short texts are padded to one window, with the extra n-grams masked out."""
        strings = texts.fill_null("").to_pylist()
        lengths = np.fromiter(map(len, strings), np.int64)
        codes, bounds = to_code_points(
            [string.ljust(self.guarantee) for string in strings]
        )
        codes, starts = codes.copy(), bounds[:-1]
        codes[concat_ranges(starts + lengths, np.diff(bounds) - lengths)] = _PADDING
        hashes = self.gram_hashes(codes)
        n_grams = np.maximum(lengths - self.gram + 1, 1)
        hashes[
            concat_ranges(starts + n_grams, np.maximum(self.window - n_grams, 0))
        ] = (1 << HASH_BITS) - 1

        n_windows = np.where(lengths > 0, np.diff(bounds) - self.guarantee + 1, 0)
        min_indices = _rightmost_minima(hashes, self.window)[
            concat_ranges(starts, n_windows)
        ]
        selected = min_indices[run_bounds(min_indices)[:-1]]
        offsets = np.searchsorted(selected, bounds)
        positions = (selected - np.repeat(starts, np.diff(offsets))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            to_struct_array(position=positions, hash=hashes[selected].view(np.int64)),
        )

    def gram_hashes(self, codes: np.ndarray) -> np.ndarray:
        """Compute each n-gram's polynomial rolling hash, mixed so that all are equally likely to be the minimum."""
        return (
            mix_hash(SpanHasher(codes)(slice(None, -self.gram), slice(self.gram, None)))
            >> _POSITION_BITS
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1.0 if both are empty."""
    intersection_size, union_size = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Concatenate a fingerprint's hashes in order as fixed-width lowercase hexadecimal."""
    hex_hashes = transform(
        fingerprint["hash"], lambda value: lpad(F.hex(value), HASH_BITS // 4, "0")
    )
    return lower(array_join(hex_hashes, ""))


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the rightmost minimum hash in each sliding window.

    The span covered doubles at each step. The bits below the hash decrease as the offset grows, which breaks ties.
    """
    minima = hashes << _POSITION_BITS | MAX_WINDOW - 1
    span = 1
    while step := min(span, window - span):
        minima = np.minimum(minima[:-step], minima[step:] - step)
        span = span + step
    return np.arange(len(minima)) + (~minima & MAX_WINDOW - 1).view(np.int64)
