"""Exact substring deduplication using super-k-mer partitioning, a technique from k-mer counting.

A window's *minimiser* is the smallest hash of its short word n-grams. Identical windows have the same minimiser, so
it can serve as the partition key. Consecutive windows usually share a minimiser, and each such run, a *super-k-mer*,
is shuffled as a single string. This shuffles about three copies of the corpus instead of one per word in the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from panelcast.cluster import task_count
from panelcast.llm.support.arrays import (
    lengths_to_bounds,
    group_minimum,
    mix_hash,
    segment_ids,
    pattern_hashes,
    concat_ranges,
    run_bounds,
)
from panelcast.llm.support.documents import (
    DOCUMENT_KEY_COLUMNS,
    SPANS_SCHEMA,
    annotate_rows,
    document_key,
    select_keyed_texts,
    merge_spans,
    null_to_empty_array,
    total_text_bytes,
)
from panelcast.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    unpack_payload_rows,
)
from panelcast.llm.support.text import (
    chunked_udf,
    rechunk_batches,
    to_flat_bytes,
    from_flat_bytes,
    map_text_batches,
    to_struct_array,
    split_words,
    find_word_boundaries,
)

# Bytes of text per map-side batch. A batch's super-k-mers are deduplicated and packed together before the shuffle.
_SEND_BATCH_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, minimiser: int = 4, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a window of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, not the
    deduplicated output, and repeats within the same id are kept. Each removed word is deleted from `text` along with
    its trailing whitespace; null text stays null.

    Adds `n_words` (the input word count), `n_removed` and `removed_spans` (sorted `[start, end)` word spans).
    `minimiser` (words per minimiser) and `bucket_bytes` (bytes a task sorts at once) do not affect the result.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("the minimiser must have from 1 to `window` words")
    texts = select_keyed_texts(docs)
    partitioner = _WindowPartitioner.sized_for(texts, window, minimiser, bucket_bytes)
    repeated_spans = (
        partitioner.route.deliver(
            map_text_batches(texts, partitioner.send, PAYLOAD_SCHEMA)
        )
        .groupBy("address")
        .applyInArrow(
            lambda payloads: _find_repeated_spans(
                unpack_payload_rows(payloads), window
            ),
            "doc_id long, version long, start int, end int",
        )
    )
    spans = sort_array(collect_list(struct("start", "end")))
    spans_by_doc = (
        merge_spans(repeated_spans, *DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(spans.alias("spans"))
    )
    remove_spans_udf = chunked_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}",
    )
    return annotate_rows(
        docs,
        spans_by_doc,
        document_key(),
        lambda annotation: remove_spans_udf(
            "text", null_to_empty_array(annotation["spans"])
        ),
        sparse=True,
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets by minimiser, or by full-window hash if that bucket is skewed (in `crowded`)."""

    window: int
    minimiser: int
    route: ShuffleRouter
    crowded: np.ndarray

    @classmethod
    def sized_for(
        cls, texts: DataFrame, window: int, minimiser: int, bucket_bytes: int
    ) -> _WindowPartitioner:
        """Derive the bucket count from the corpus size, then measure the buckets to detect skew.

        A frequent phrase with a small hash can push a bucket to many times its target size.
        """
        replication_factor = 1 + (window - 1) / ((window - minimiser + 2) / 2)
        n_buckets = max(
            task_count(texts.sparkSession),
            math.ceil(replication_factor * total_text_bytes(texts) / bucket_bytes),
        )
        partitioner = cls(
            window, minimiser, ShuffleRouter(n_buckets), np.empty(0, np.int64)
        )
        bucket_sizes = (
            map_text_batches(texts, partitioner._loads, "bucket long, n_bytes long")
            .groupBy("bucket")
            .sum("n_bytes")
        )
        skewed_buckets = (
            bucket_sizes.where(col("sum(n_bytes)") > 2 * bucket_bytes)
            .select("bucket")
            .toArrow()
        )
        return replace(partitioner, crowded=skewed_buckets["bucket"].to_numpy())

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in self._records(batches):
            yield self.route.send(
                records.drop_columns("bucket"), records["bucket"].to_numpy()
            )

    def _loads(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in self._records(batches):
            sizes = pa.table(
                {
                    "bucket": records["bucket"],
                    "n_bytes": pc.binary_length(records["words"]),
                }
            )
            totals = sizes.group_by("bucket", use_threads=False).aggregate(
                [("n_bytes", "sum")]
            )
            yield from totals.rename_columns(sizes.column_names).to_batches()

    def _records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield the super-k-mers of each chunk of documents with their bucket assignments.

        A super-k-mer that also occurs under a smaller id in the same chunk is a known duplicate. It is sent without
        its words to an arbitrary bucket, so even a passage found in a third of all documents reaches its own bucket
        only once per chunk.
        """
        for batch in rechunk_batches(batches, "text", _SEND_BATCH_BYTES):
            records = pa.concat_batches(
                [self._super_kmers(part) for part in rechunk_batches([batch], "text")]
            )
            doc_ids, versions, starts = (
                records[name].to_numpy() for name in (*DOCUMENT_KEY_COLUMNS, "start")
            )
            is_duplicate = doc_ids > group_minimum(
                records["words"].dictionary_encode().indices.to_numpy(), doc_ids
            )
            words = pc.if_else(
                is_duplicate, pa.scalar(b"", pa.large_binary()), records["words"]
            )
            bucket = np.where(
                is_duplicate,
                self.route.address_of(mix_hash(doc_ids, versions, starts)),
                records["bucket"],
            )
            records = records.drop_columns(["words", "bucket"])
            yield pa.table(
                records.append_column("words", words).append_column("bucket", bucket)
            )

    def _super_kmers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        window_starts, window_counts = words.window_starts(self.window)
        rows = segment_ids(window_counts)
        word_hashes = words.hashes()
        ngram_hashes = pattern_hashes(word_hashes, range(self.minimiser))
        n_windows = max(len(word_hashes) - self.window + 1, 0)
        n_grams = self.window - self.minimiser + 1
        keys = mix_hash(
            reduce(
                np.minimum,
                (ngram_hashes[shift : shift + n_windows] for shift in range(n_grams)),
            )[window_starts]
        )
        if (is_skewed := np.isin(self.route.address_of(keys), self.crowded)).any():
            keys[is_skewed] = mix_hash(
                pattern_hashes(word_hashes, range(self.window))[
                    window_starts[is_skewed]
                ]
            )
        runs = run_bounds(rows, keys)
        run_starts = runs[:-1]
        lengths = np.diff(runs) + self.window - 1
        return pa.record_batch(
            {name: batch[name].take(rows[run_starts]) for name in DOCUMENT_KEY_COLUMNS}
            | {
                "start": (
                    window_starts[run_starts] - words.bounds[rows[run_starts]]
                ).astype(np.int32),
                "n_words": lengths.astype(np.int32),
                "words": pa.array(
                    words.phrases(
                        window_starts[run_starts], window_starts[run_starts] + lengths
                    ),
                    pa.large_binary(),
                ),
                "bucket": self.route.address_of(keys[run_starts]),
            }
        )


def _find_repeated_spans(records: pa.Table, window: int) -> pa.Table:
    """Return the spans of one bucket's super-k-mers whose windows also occur in a document with a smaller id."""
    words = split_words(records["words"].combine_chunks())
    window_starts, window_counts = words.window_starts(window)
    rows = segment_ids(window_counts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    duplicate_idx = _find_duplicate_windows(
        word_ids, window_starts, records["doc_id"].to_numpy()[rows], window
    )
    runs = run_bounds(
        rows[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    run_starts = duplicate_idx[runs[:-1]]
    known_duplicates = np.flatnonzero(words.counts == 0)

    record_idx = np.concatenate([rows[run_starts], known_duplicates])
    offsets = np.concatenate(
        [
            window_starts[run_starts] - words.bounds[rows[run_starts]],
            np.zeros_like(known_duplicates),
        ]
    )
    lengths = np.concatenate(
        [np.diff(runs) + window - 1, records["n_words"].to_numpy()[known_duplicates]]
    )
    start = records["start"].to_numpy()[record_idx] + offsets
    spans = {"start": start.astype(np.int32), "end": (start + lengths).astype(np.int32)}
    return pa.table(
        {name: records[name].take(record_idx) for name in DOCUMENT_KEY_COLUMNS} | spans
    )


def _find_duplicate_windows(
    word_ids: np.ndarray, window_starts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted indices into `window_starts` of windows that also occur in a document with a smaller id.

    Sorting by hash filters out windows that occur only once. The remaining candidates are sorted by their words, so
    the result is exact.
    """
    hashes = pattern_hashes(word_ids.astype(np.uint64), range(window))[window_starts]
    order = np.argsort(hashes)
    group_sizes = np.diff(run_bounds(hashes[order]))
    candidates = np.sort(order[np.repeat(group_sizes > 1, group_sizes)])
    if not len(candidates):
        return candidates
    contents = (
        sliding_window_view(word_ids, window)[window_starts[candidates]]
        .view(f"S{window * word_ids.itemsize}")
        .ravel()
    )
    _, group_ids = np.unique(contents, return_inverse=True)
    return candidates[
        doc_ids[candidates] > group_minimum(group_ids, doc_ids[candidates])
    ]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, bounds = to_flat_bytes(texts)
    word_starts = np.append(find_word_boundaries(data, bounds)[0], len(data))
    first_word = np.searchsorted(word_starts, bounds)
    n_spans = spans.value_lengths().to_numpy()
    rows = segment_ids(n_spans)
    start, end = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    byte_starts = word_starts[first_word[rows] + start]
    byte_lengths = (
        np.minimum(word_starts[first_word[rows] + end], bounds[rows + 1]) - byte_starts
    )

    def sum_per_text(span_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(span_values)[lengths_to_bounds(n_spans)])

    remaining_bytes = np.delete(
        np.frombuffer(data, np.uint8), concat_ranges(byte_starts, byte_lengths)
    ).tobytes()
    cleaned_texts = (
        from_flat_bytes(remaining_bytes, np.diff(bounds) - sum_per_text(byte_lengths))
        .view(pa.large_string())
        .cast(texts.type)
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=np.diff(first_word),
        n_removed=sum_per_text(end - start),
        removed_spans=spans,
    )
