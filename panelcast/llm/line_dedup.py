"""Exact and near-duplicate line removal using a partition-based edit-distance join.

The join is Pass-Join (Li et al. 2011). Each line is split into `max_edits + 1` segments, so any line within
`max_edits` edits must contain at least one segment unchanged, at nearly the same offset. Segments are indexed by line
length and segment number, and each line probes those indexes with the few substrings that could match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    xxhash64,
)

from panelcast.cluster import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    task_count,
)
from panelcast.llm.crowded_segments import refine_blocking_keys, enumerate_probes
from panelcast.llm.edit_distance import MAX_BOUND, bounded_edit_distances
from panelcast.llm.support.arrays import (
    SpanHasher,
    lengths_to_bounds,
    mix_hash,
    pattern_hashes,
    concat_ranges,
    run_bounds,
)
from panelcast.llm.support.documents import (
    DOCUMENT_KEY_COLUMNS,
    annotate_rows,
    document_key,
    select_keyed_texts,
    null_to_empty_array,
)
from panelcast.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    unpack_payload_rows,
)
from panelcast.llm.support.sieve import BitmapFilter
from panelcast.llm.support.text import (
    WHITESPACE,
    chunked_udf,
    rechunk_batches,
    to_code_points,
    map_text_batches,
    to_struct_array,
)
from panelcast.llm.support.tiles import compare_in_tiles, tile_extents
from panelcast.operators.joins import lookup_join

POSTINGS_PER_BUCKET = 1_000_000
LINES_PER_BLOCK = 4096
_PAIRS_PER_STEP = 1 << 17

# Keys with more lines than this are split into finer blocking keys instead of being compared pairwise.
HOT_KEY_THRESHOLD = 4096

# Line content is identified by two independent hashes, 96 bits in total.
_CONTENT_KEY = ("line_id", "checksum")
_POSITION_KEY = (*DOCUMENT_KEY_COLUMNS, "line_no")

# Posting flags: _SEGMENT marks one of the line's own segments; _SHARED marks a key already known to be shared.
_SEGMENT, _SHARED = 1, 2


@dataclass(frozen=True)
class _EditTolerance:
    max_edits: int
    min_length: int

    def edits(self, longer_length: np.ndarray) -> np.ndarray:
        """Return the edit-distance threshold for a pair of lines, given the length of the longer one."""
        return (
            self.max_edits
            * np.minimum(longer_length, self.min_length)
            // self.min_length
        )

    def bounds(self, length: Column) -> Column:
        """Return the edit-distance thresholds that can apply to a line of this length, on either side of a pair."""

        def allowed_edits(longer_length: Column) -> Column:
            return floor(
                self.max_edits
                * least(longer_length, lit(self.min_length))
                / self.min_length
            )

        thresholds = sequence(lit(1), lit(self.max_edits))
        return F.filter(
            thresholds,
            lambda edits: edits.between(
                allowed_edits(length), allowed_edits(length + edits)
            ),
        )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 15
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within `max_edits` character edits.

    Text is split on line feeds, and lines are trimmed of whitespace before comparison. Lines are ordered by document
    id, then line number; texts that share an id are ordered by hash. Matching runs against the input, so the earlier
    line may itself be removed. Blank lines are always kept.

    Rewrites `text`, preserving nulls, and adds `n_lines` (the number of non-blank input lines) and `removed_lines`
    (the sorted, zero-based numbers of the removed lines, counting blank lines too).

    Short lines often match by chance, so the threshold scales with length. The full `max_edits` applies when the longer
    line of a pair has at least `min_length` characters, and proportionally fewer edits below that. The defaults allow
    two edits for 15 or more characters, one for 8 to 14, and none for 7 or fewer.
    """
    if not 0 <= max_edits <= MAX_BOUND or min_length <= max(max_edits, 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_BOUND}, and min_length above both it and 1"
        )
    lines_df = _explode_lines(docs)
    occurrences_df = materialize(lines_df.drop("line"))
    near_duplicates_df = _find_near_duplicates(
        lines_df, occurrences_df.count(), _EditTolerance(max_edits, min_length)
    )
    duplicates_df = _find_exact_duplicates(occurrences_df).union(near_duplicates_df)
    removals_df = duplicates_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )
    remove_lines_udf = chunked_udf(
        _remove_lines, "text string, n_lines long, removed_lines array<int>"
    )
    return annotate_rows(
        docs,
        removals_df,
        document_key(),
        lambda removal: remove_lines_udf(
            "text", null_to_empty_array(removal["line_nos"])
        ),
        sparse=True,
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            posexplode_outer(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", btrim(make_valid_utf8("line"), lit(WHITESPACE.decode())))
        .where(col("line") != "")
        .withColumns({"line_id": xxhash64("line"), "checksum": F.hash("line")})
    )


def _remove_lines(texts: pa.Array, line_nos: pa.ListArray) -> pa.StructArray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    bounds = lines_per_text.offsets.to_numpy()
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        np.repeat(bounds[:-1], line_nos.value_lengths().to_numpy())
        + line_nos.flatten().to_numpy()
    ] = False
    cleaned_texts = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_bounds(keep_mask)[bounds], lines.filter(keep_mask)
        ),
        "\n",
    )
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_lines=np.diff(lengths_to_bounds(is_non_blank)[bounds]),
        removed_lines=line_nos,
    )


def _find_exact_duplicates(occurrences_df: DataFrame) -> DataFrame:
    """Return the positions of exact duplicate lines, excluding the first occurrence of each."""
    position = struct(*_POSITION_KEY)
    first_occurrences_df = occurrences_df.groupBy(*_CONTENT_KEY).agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    repeated_df = materialize(first_occurrences_df.where(col("n") > 1).drop("n"))
    return (
        lookup_join(occurrences_df, repeated_df, _CONTENT_KEY)
        .where(position != col("first"))
        .select(*_POSITION_KEY)
    )


def _find_near_duplicates(
    lines_df: DataFrame, n_lines: int, tolerance: _EditTolerance
) -> DataFrame:
    """Return the first position of each distinct line within the edit threshold of a different, earlier line.

    The index is probed using hashes only, so text is shuffled only for lines that share a key with another line. If
    their ids are too large to broadcast, a bitmap filter is used instead, and the join with the keys drops its false
    positives.
    """
    n_buckets = math.ceil(
        n_lines * len(enumerate_probes(tolerance.max_edits)) / POSTINGS_PER_BUCKET
    )
    router = ShuffleRouter(max(task_count(lines_df.sparkSession), n_buckets))
    postings_df = map_text_batches(
        lines_df.select("line_id", "line"),
        partial(_send_postings, router, tolerance),
        PAYLOAD_SCHEMA,
    )
    shared_keys_df = materialize(
        router.deliver(postings_df)
        .groupBy("address")
        .applyInArrow(_filter_shared_keys, "key long, line_id long, is_segment boolean")
        .groupBy("line_id")
        .agg(collect_set(struct("key", "is_segment")).alias("keys"))
    )
    line_ids_df = shared_keys_df.select("line_id")
    if fits_broadcast(line_ids_df):
        prefiltered_df = lines_df.join(broadcast(line_ids_df), "line_id", "left_semi")
    else:
        prefiltered_df, _ = BitmapFilter(line_ids_df).split(lines_df, [col("line_id")])
    candidates_df = materialize(
        prefiltered_df.groupBy("line_id", "line")
        .agg(F.min(struct(*_POSITION_KEY)).alias("first"))
        .join(shared_keys_df, "line_id")
    )
    keyed_lines_df = _split_hot_keys(candidates_df, tolerance).select(
        "first.*", "line", "key", "is_segment"
    )
    verify = partial(_find_lines_with_earlier_match, tolerance)
    return compare_in_tiles(
        keyed_lines_df,
        _POSITION_KEY,
        LINES_PER_BLOCK,
        verify,
        "doc_id long, version long, line_no int",
    )


def _split_hot_keys(candidates_df: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Return one row per line and key, replacing hot keys with finer blocking keys."""
    keyed_lines_df = candidates_df.select("line_id", "first", "line", inline("keys"))
    hot_keys_df = materialize(
        keyed_lines_df.groupBy("key")
        .count()
        .where(col("count") > HOT_KEY_THRESHOLD)
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return keyed_lines_df
    hot_keys_df = broadcast_if_small(hot_keys_df)
    hot_line_ids_df = (
        keyed_lines_df.join(hot_keys_df, "key", "left_semi")
        .select("line_id")
        .distinct()
    )
    hot_lines_df = materialize(
        candidates_df.drop("keys").join(hot_line_ids_df, "line_id", "left_semi")
    )
    line_thresholds_df = hot_lines_df.withColumn(
        "edits", explode(tolerance.bounds(F.length("line")))
    )
    rekeyed_df = hot_lines_df.join(
        refine_blocking_keys(
            line_thresholds_df, tolerance.max_edits, HOT_KEY_THRESHOLD
        ),
        "line_id",
    )
    return keyed_lines_df.join(hot_keys_df, "key", "left_anti").unionByName(
        materialize(rekeyed_df)
    )


def _build_postings(
    batch: pa.RecordBatch, tolerance: _EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one posting per line and probe. Unshifted probes at a line's own length are its index entries.

    Each edit threshold has a separate index of the lines that can be on either side of a pair with that threshold.
    """
    code_points, bounds = to_code_points(batch["line"].to_pylist())
    lengths = np.diff(bounds)
    span_hasher = SpanHasher(code_points)
    for edits in range(1, tolerance.max_edits + 1):
        rows = np.flatnonzero(
            (tolerance.edits(lengths) <= edits)
            & (edits <= tolerance.edits(lengths + edits))
        )
        if not len(rows):
            continue
        length_diff, segment, shift = np.array(enumerate_probes(edits)).T
        line_start, line_end, target_length = (
            bounds[rows, None],
            bounds[rows + 1, None],
            lengths[rows, None] - length_diff,
        )
        start, end = (
            line_start + shift + target_length * boundary // (edits + 1)
            for boundary in (segment, segment + 1)
        )
        hashes = span_hasher(
            start.clip(line_start, line_end), end.clip(line_start, line_end)
        )
        flags = np.where((length_diff == 0) & (shift == 0), _SEGMENT, 0).astype(
            np.uint8
        )
        yield pa.record_batch(
            {
                "key": mix_hash(
                    hashes, target_length, segment + edits * (MAX_BOUND + 1)
                ).ravel(),
                "line_id": np.repeat(batch["line_id"].to_numpy()[rows], len(flags)),
                "flags": np.tile(flags, len(rows)),
            }
        )


def _send_postings(
    router: ShuffleRouter, tolerance: _EditTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build postings and route them to shuffle buckets.

    Only one posting per key and batch goes to that key's bucket. The rest are already known to share the key, so they
    are spread across arbitrary buckets to avoid skew.
    """
    for batch in batches:
        distinct_lines = batch.take(
            np.unique(batch["line_id"].to_numpy(), return_index=True)[1]
        )
        postings = [
            posting_batch
            for chunk in rechunk_batches([distinct_lines], "line")
            for posting_batch in _build_postings(chunk, tolerance)
        ]
        if not postings:
            continue
        keys, line_ids, flags, key_bounds = _group_postings_by_key(
            pa.concat_batches(postings)
        )
        flags |= np.repeat(
            np.where(np.diff(key_bounds) > 1, _SHARED, 0).astype(np.uint8),
            np.diff(key_bounds),
        )
        bucket_ids = router.address_of(mix_hash(line_ids, line_ids.sum()))
        bucket_ids[key_bounds[:-1]] = router.address_of(keys[key_bounds[:-1]])
        yield router.send(
            pa.table({"key": keys, "line_id": line_ids, "flags": flags}), bucket_ids
        )


def _filter_shared_keys(payloads: pa.Table) -> pa.Table:
    """Return the postings in a bucket whose key may join a segment of one line to a substring of another."""
    keys, line_ids, flags, key_bounds = _group_postings_by_key(
        unpack_payload_rows(payloads)
    )
    key_flags = np.bitwise_or.reduceat(flags, key_bounds[:-1])
    has_multiple_lines = np.minimum.reduceat(
        line_ids, key_bounds[:-1]
    ) != np.maximum.reduceat(line_ids, key_bounds[:-1])
    keep_mask = np.repeat(
        (has_multiple_lines & (key_flags & _SEGMENT > 0)) | (key_flags & _SHARED > 0),
        np.diff(key_bounds),
    )
    is_segment = flags[keep_mask] & _SEGMENT > 0
    return pa.table(
        {
            "key": keys[keep_mask].view(np.int64),
            "line_id": line_ids[keep_mask],
            "is_segment": is_segment,
        }
    )


def _group_postings_by_key(
    postings: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, ...]:
    """Return the posting columns sorted by key, followed by the bounds of each key's group."""
    order = np.argsort(postings["key"].to_numpy())
    keys, line_ids, flags = (
        postings[name].to_numpy()[order] for name in ("key", "line_id", "flags")
    )
    return keys, line_ids, flags, run_bounds(keys)


def _find_lines_with_earlier_match(
    tolerance: _EditTolerance, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the positions of lines that are near-duplicates of an earlier line in the same tile.

    Candidates are compared in batches of increasing size, stopping early for each line once it has a match.
    """
    encoded = tiles["line"].dictionary_encode()
    line_indices = encoded.indices.to_numpy()
    code_points, bounds = to_code_points(encoded.dictionary.to_pylist())
    parities = _bigram_parities(code_points, bounds)[line_indices]
    max_edits = tolerance.max_edits
    allowed_edits = tolerance.edits(np.diff(bounds))[line_indices]
    side = tiles["side"].to_numpy()
    is_segment = tiles["is_segment"].to_numpy(zero_copy_only=False)
    next_candidate, _ = tile_extents(tiles)
    matched = np.zeros(len(line_indices), bool)
    active_rows = np.arange(len(line_indices))
    step = 2
    while len(
        active_rows := active_rows[
            ~matched[active_rows] & (next_candidate[active_rows] < active_rows)
        ]
    ):
        step = max(1, min(4 * step, _PAIRS_PER_STEP // len(active_rows)))
        counts = np.minimum(active_rows - next_candidate[active_rows], step)
        later = np.repeat(active_rows, counts)
        earlier = concat_ranges(next_candidate[active_rows], counts)
        next_candidate[active_rows] += counts
        passes_parity_filter = (
            np.bitwise_count(parities[later] ^ parities[earlier]) <= 4 * max_edits
        )
        later = later[passes_parity_filter]
        earlier = earlier[passes_parity_filter]
        is_join_pair = (side[later] == -side[earlier]) & (
            is_segment[later] | is_segment[earlier]
        )
        later = later[is_join_pair]
        earlier = earlier[is_join_pair]
        distances = bounded_edit_distances(
            code_points, bounds, line_indices[later], line_indices[earlier], max_edits
        )
        matched[
            later[
                (distances > 0)
                & (
                    distances
                    <= np.maximum(allowed_edits[later], allowed_edits[earlier])
                )
            ]
        ] = True
    return tiles.select(list(_POSITION_KEY)).filter(matched)


def _bigram_parities(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 64-bit parity signature per line. Each bigram flips one bit, so an edit changes at most four bits."""
    prefix_xor = np.zeros(len(code_points), np.uint64)
    np.bitwise_xor.accumulate(
        np.uint64(1) << (pattern_hashes(code_points, (0, 1)) >> 58), out=prefix_xor[1:]
    )
    return prefix_xor[bounds[1:] - 1] ^ prefix_xor[bounds[:-1]]
