"""Benchmark decontamination using spaced seeds, which tolerate a few word substitutions.

A seed is the hash of the words at the `#` positions of a fixed mask; words at `-` positions are ignored. Corpus
seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from panelcast.cluster import materialize
from panelcast.llm.support.arrays import pattern_hashes
from panelcast.llm.support.documents import (
    DOCUMENT_KEY_COLUMNS,
    annotate_rows,
    document_key,
    select_keyed_texts,
    merge_spans,
    null_to_empty_array,
    with_row_struct,
)
from panelcast.llm.support.text import (
    NON_ALPHANUMERIC,
    TokenizedBatch,
    rechunk_batches,
    map_text_batches,
    split_words,
)
from panelcast.operators.joins import lookup_join

# The benchmark seed bitmap has 2**8 bits per seed, capped at 16 MB. A denser one sends more false positives to the join.
_SPARE_BITS, _MAX_BITMAP_BITS = 8, 27

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and the seed masks used to detect overlaps.

    An overlap is `window` consecutive document words that differ from as many consecutive words of a benchmark item
    in at most `substitutions` positions. The masks must be lossless: for any substitution positions, some mask must
    fit in the window with no substitution at a `#`.

    Items shorter than the window are compared in full, with proportionally fewer substitutions allowed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window:
            raise ValueError("substitutions must be from 0 to below the window")
        if any(
            set(mask) - set("#-")
            or mask[:1] + mask[-1:] != "##"
            or len(mask) > self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is made of '#' and '-', starts and ends with '#', and fits into the window"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {positions}"
                )

    @property
    def offsets(self) -> list[tuple[int, ...]]:
        return [
            tuple(i for i, char in enumerate(mask) if char == "#")
            for mask in self.masks
        ]

    def allowed(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in an overlap of `size` words, where `size <= window`."""
        return self.substitutions * size // self.window

    def offsets_for(self, size: int) -> list[tuple[int, ...]]:
        """Return lossless mask offsets for overlaps of `size` words.

        Shorter overlaps use the pigeonhole principle: with more segments than substitutions, one matches exactly.
        """
        return (
            self.offsets
            if size == self.window
            else [tuple(range(size // (self.allowed(size) + 1)))]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag and `overlaps`, the sorted matching word spans `[start, end)` with their `item_id`.

    `benchmark` has `item_id` and `text`. Words are runs of letters and digits in any script, compared in lowercase
    and indexed from 0. Items shorter than the window must match in full: by default with at most one substitution for
    7 to 12 words, and exactly for fewer, down to a single word. Only items without words can never match. Items with
    duplicate text are reported under their smallest id.
    """

    def build_result_struct(match: Column) -> Column:
        return struct(
            match.isNotNull().alias("contaminated"),
            null_to_empty_array(match["overlaps"]).alias("overlaps"),
        )

    return annotate_rows(
        docs,
        _find_overlaps(docs, benchmark, seeds),
        document_key(),
        build_result_struct,
        sparse=True,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving the input columns."""
    return (
        find_contamination(with_row_struct(docs), benchmark, seeds)
        .where(~col("contaminated"))
        .select("row.*")
    )


def count_hits_per_item(annotated_docs: DataFrame) -> DataFrame:
    """Count the `find_contamination` rows that match each item, as `n_documents`. Items without hits are omitted.

    Review this before dropping rows: an item that is just a common word or phrase flags every text containing it.
    """
    items = annotated_docs.select(
        explode(array_distinct("overlaps.item_id")).alias("item_id")
    )
    return items.groupBy("item_id").agg(count("*").alias("n_documents"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    item_seeds = materialize(
        _build_seed_table(items, seeds, range(1, seeds.window + 1))
        .select(
            "seed",
            "item_id",
            col("context").alias("item_context"),
            col("n_words").alias("item_words"),
        )
        .distinct()
    )
    sizes = [
        size
        for (size,) in item_seeds.select(least("item_words", lit(seeds.window)))
        .distinct()
        .collect()
    ]
    hits = lookup_join(
        _build_seed_table(
            select_keyed_texts(docs), seeds, sizes, _build_seed_bitmap(item_seeds)
        ),
        item_seeds,
        ["seed"],
    )
    spans = hits.mapInArrow(
        lambda batches: (_verify_hits(batch, seeds) for batch in batches),
        "doc_id long, version long, item_id long, start int, end int",
    )
    overlaps = sort_array(collect_list(struct("start", "end", "item_id")))
    return (
        merge_spans(spans, *DOCUMENT_KEY_COLUMNS, "item_id")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(overlaps.alias("overlaps"))
    )


def _build_seed_bitmap(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a size-capped bitmap of the seeds' leading bits to filter out most non-matches before the join."""
    bits = min(item_seeds.count().bit_length() + _SPARE_BITS, _MAX_BITMAP_BITS)
    slot = shiftrightunsigned("seed", 64 - bits)
    nonzero_blocks = (
        item_seeds.groupBy(shiftright(slot, 6).alias("at"))
        .agg(
            bit_or(
                call_function(
                    "shiftleft", lit(1).cast("bigint"), (slot % 64).cast("int")
                )
            ).alias("flags")
        )
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[nonzero_blocks["at"].to_numpy()] = nonzero_blocks["flags"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast((bits, bitmap))


def _build_seed_table(
    texts: DataFrame,
    seeds: SpacedSeeds,
    sizes: Iterable[int],
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed that passes the bitmap filter, with all columns of `texts` except `text`.

    `context` holds the hashes of all words less than a window from the seed's `position`, zero-padded outside the
    text. Masks are chosen for the given overlap `sizes`. Without a bitmap, the texts are treated as benchmark items
    and each uses only the masks for its own size.
    """
    context_offsets = np.arange(1 - seeds.window, seeds.window)
    sizes_by_mask = {}
    for size in sizes:
        for offsets in seeds.offsets_for(size):
            sizes_by_mask.setdefault(offsets, []).append(size)

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        if bitmap is None:
            return np.arange(len(hashes))
        bits, flags = bitmap.value
        slots = (hashes >> (64 - bits)).view(np.int64)
        return np.flatnonzero((flags[slots >> 6] >> (slots & 63)) & 1)

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            words = _normalize_and_split(batch["text"])
            word_hashes = words.hashes()
            for offsets, mask_sizes in sizes_by_mask.items():
                hashes = pattern_hashes(word_hashes, offsets)
                positions = find_candidates(hashes)
                rows = np.searchsorted(words.bounds, positions, side="right") - 1
                is_valid = positions + offsets[-1] < words.bounds[rows + 1]
                if bitmap is None:
                    is_valid &= np.isin(
                        np.minimum(words.counts[rows], seeds.window), mask_sizes
                    )
                positions, rows = positions[is_valid], rows[is_valid]
                context_indices = positions[:, None] + context_offsets
                in_bounds = (context_indices >= words.bounds[rows, None]) & (
                    context_indices < words.bounds[rows + 1, None]
                )
                context = (
                    word_hashes.take(context_indices, mode="clip").view(np.int64)
                    * in_bounds
                )
                seed_columns = {
                    "seed": hashes[positions].view(np.int64),
                    "position": positions - words.bounds[rows],
                    "n_words": words.counts[rows],
                    "context": pa.ListArray.from_arrays(
                        np.arange(len(positions) + 1) * len(context_offsets),
                        context.ravel(),
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in key_columns}
                    | seed_columns
                )

    key_columns = texts.drop("text").columns
    schema = (
        ", ".join(
            f"{name} long" for name in [*key_columns, "seed", "position", "n_words"]
        )
        + ", context array<long>"
    )
    return map_text_batches(
        texts.withColumn("text", make_valid_utf8("text")), generate_seeds, schema
    )


def _normalize_and_split(texts: pa.Array) -> TokenizedBatch:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
        NON_ALPHANUMERIC,
    )


def _verify_hits(hits: pa.RecordBatch, seeds: SpacedSeeds) -> pa.RecordBatch:
    """Slide a window over the aligned words around each hit and return the span covering all matching windows."""
    radius = seeds.window - 1
    doc_context, item_context = (
        hits[name].flatten().to_numpy().reshape(-1, 2 * radius + 1)
        for name in ("context", "item_context")
    )
    size = np.minimum(hits["item_words"].to_numpy(), seeds.window)[:, None]
    max_substitutions = seeds.allowed(size)
    # Positions outside either text cost more than the substitution limit, so windows containing them never match.
    costs = np.where(
        (doc_context == 0) | (item_context == 0),
        seeds.window,
        doc_context != item_context,
    )
    prefix_sums = np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))
    starts = np.arange(seeds.window)
    is_match = (
        np.take_along_axis(prefix_sums, starts + size, axis=1) - prefix_sums[:, starts]
        <= max_substitutions
    )
    context_start = hits["position"].to_numpy() - radius
    start = context_start + is_match.argmax(axis=1)
    end = context_start + radius - is_match[:, ::-1].argmax(axis=1) + size[:, 0]
    spans = hits.select([*DOCUMENT_KEY_COLUMNS, "item_id"])
    spans = spans.append_column("start", start.astype(np.int32)).append_column(
        "end", end.astype(np.int32)
    )
    return spans.filter(is_match.any(axis=1))
