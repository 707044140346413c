"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints within a small Hamming distance match on some of their bit blocks, which serve as blocking keys for
candidates. Each candidate group is stored as bit planes, so a single word operation updates the distances from one
fingerprint to 64 others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from panelcast.cluster import materialize
from panelcast.llm.support.arrays import segment_ids, concat_ranges
from panelcast.llm.support.components import (
    LINKS_SCHEMA,
    contract_to_stars,
    propagate_minimum,
)
from panelcast.llm.support.documents import (
    DOCUMENT_KEY_COLUMNS,
    annotate_rows,
    document_key,
    select_keyed_texts,
)
from panelcast.llm.support.text import chunked_udf, hash_strings, split_words
from panelcast.llm.support.tiles import compare_in_tiles, tile_extents
from panelcast.operators.joins import lookup_join

FINGERPRINTS_PER_BLOCK = 8192
_WORDS_PER_STEP = 1 << 16
_ALL_LANES = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector that links documents whose fingerprints differ in at most `max_distance` bits."""

    shingle_words: int = 3
    max_distance: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 62:
            raise ValueError(
                "shingles need at least one word, and max_distance must be from 0 to 62"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting repeats.

        Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than a shingle forms one shingle.
        Null text and text without words get fingerprint 0, which is linked like any other value.
        """
        return chunked_udf(partial(_compute_fingerprints, self.shingle_words), "long")(
            text
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

        Rows with a null id are linked like any other. `component_id` is null only if all ids in the component are.
        """
        fingerprints = materialize(
            docs.select("doc_id", self.fingerprint("text").alias("node"))
        )
        component_ids = self._smallest_linked(fingerprints, col("doc_id"))
        return lookup_join(fingerprints, component_ids, ["node"]).select(
            "doc_id",
            col("node").alias("fingerprint"),
            col("smallest").alias("component_id"),
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per connected component, the one with the smallest id, with its columns unchanged.

        Ties are broken by a hash of the text, then by a hash of the whole row.
        """
        fingerprints = materialize(
            select_keyed_texts(docs).select(
                *DOCUMENT_KEY_COLUMNS, self.fingerprint("text").alias("node")
            )
        )
        key_struct = struct(*DOCUMENT_KEY_COLUMNS)
        duplicate_keys = (
            lookup_join(
                fingerprints, self._smallest_linked(fingerprints, key_struct), ["node"]
            )
            .groupBy(
                *DOCUMENT_KEY_COLUMNS, (key_struct == col("smallest")).alias("stays")
            )
            .count()
            .where(~col("stays") | (col("count") > 1))
        )
        key_columns = [value.alias(name) for name, value in document_key().items()]
        annotated = annotate_rows(
            docs.select(*key_columns, struct("*").alias("row")),
            duplicate_keys,
            {name: col(name) for name in DOCUMENT_KEY_COLUMNS},
            lambda annotation: struct(annotation["stays"].alias("stays")),
            sparse=True,
        )
        deduplicated = (
            annotated.where("stays")
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(min_by("row", md5(to_json("row"))).alias("row"))
        )
        return (
            annotated.where(col("stays").isNull())
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def link(self, fingerprints: DataFrame) -> DataFrame:
        """Link the distinct fingerprints in `node`, giving the same components as all pairs within `max_distance`.

        Fingerprints are split into `max_distance + 2` bit blocks. Near-duplicates match on at least two of them, so
        each pair of blocks is used as a blocking key.
        """
        n_blocks = self.max_distance + 2
        block_masks = [
            (1 << end) - (1 << start)
            for start, end in pairwise(64 * n // n_blocks for n in range(n_blocks + 1))
        ]
        pair_masks = np.array(
            [first | second for first, second in combinations(block_masks, 2)],
            np.uint64,
        ).view(np.int64)
        blocking_keys = [
            xxhash64(lit(mask), col("node").bitwiseAND(mask))
            for mask in pair_masks.tolist()
        ]
        candidates = fingerprints.select(
            "node", explode(array(*blocking_keys)).alias("key")
        )
        compare = partial(_find_links_in_tiles, self.max_distance)
        return compare_in_tiles(
            candidates, ["node"], FINGERPRINTS_PER_BLOCK, compare, LINKS_SCHEMA
        )

    def _smallest_linked(self, fingerprints: DataFrame, value: Column) -> DataFrame:
        """Deduplicate the fingerprints, then return each with the minimum `value` in its component as `smallest`."""
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min(value).alias("smallest"))
        )
        return materialize(propagate_minimum(nodes, self.link(nodes), "smallest"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows = segment_ids(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    hashes = hash_strings(
        words.phrases(
            starts, np.minimum(starts + shingle_words, words.bounds[rows + 1])
        )
    )
    # Deriving bit counts from a histogram of each hash byte takes 8 passes over the shingles instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(rows << 8 | byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view(np.int64).ravel()
    )


def _find_links_in_tiles(radius: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each fingerprint with the later ones in its tile, 64 at a time, and return a spanning forest."""
    fingerprints = tiles["node"].to_numpy()
    planes, (_, tile_ends) = _to_bit_planes(fingerprints), tile_extents(tiles)
    rows = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < tile_ends)
    n_blocks = ((tile_ends[rows] - 1) >> 6) - ((rows + 1) >> 6) + 1
    all_rows = np.repeat(rows, n_blocks)
    all_blocks = concat_ranges((rows + 1) >> 6, n_blocks)
    nodes = parents = fingerprints[:0]
    for start in range(0, len(all_rows), _WORDS_PER_STEP):
        rows = all_rows[start : start + _WORDS_PER_STEP]
        blocks = all_blocks[start : start + _WORDS_PER_STEP]
        skip_low, skip_high = np.maximum(
            [rows + 1 - 64 * blocks, 64 * (blocks + 1) - tile_ends[rows]], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        queries, match_rows = _find_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        nodes, parents = contract_to_stars(
            np.concatenate([nodes, queries]),
            np.concatenate([parents, fingerprints[match_rows]]),
        )
    return pa.record_batch({"node": nodes, "parent": parents})


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`."""
    bits = np.unpackbits(
        np.pad(fingerprints, (0, -len(fingerprints) % 64)).view(np.uint8),
        bitorder="little",
    ).reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with the row index of every fingerprint within `radius`, among the active lanes of its block.

    `counter[k]` holds bit `k` of 64 Hamming distances. The counters are biased to overflow once a distance exceeds
    the radius, which deactivates that lane. A carry-save adder consumes two planes per iteration, and blocks with no
    active lanes are pruned.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL_LANES if bias >> k & 1 else 0, np.uint64)
        for k in range(counter_bits)
    ]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[k][blocks] ^ (-(queries >> k & 1)).view(np.uint64)
            for k in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
            counter[0] & partial_sum
        )
        for k in range(1, counter_bits):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active_idx = np.flatnonzero(lane_masks)
            queries, blocks, lane_masks, *counter = (
                values[active_idx] for values in (queries, blocks, lane_masks, *counter)
            )
    query_idx, lane = np.nonzero(
        np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    return queries[query_idx], 64 * blocks[query_idx] + lane
