"""Toxicity scoring with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012) with a logistic loss: instead of 1, the feature value of an n-gram present in a text
is the log ratio of its likelihood in toxic versus clean texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, make_valid_utf8, zeroifnull
from pyspark.sql.types import StructType

from panelcast.cluster import fits_broadcast, materialize, short_lived_shuffles
from panelcast.llm.support.arrays import HASH_MULTIPLIER, sorted_distinct
from panelcast.llm.support.sieve import BitmapFilter
from panelcast.llm.support.text import (
    chunked_udf,
    rechunk_batches,
    to_code_points,
    map_text_batches,
    to_struct_array,
)

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17

_COUNTS_PER_BATCH = 1 << 16
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes the n-grams of lowercased, space-padded text into `2**bits` buckets. Control characters become spaces."""

    sizes: tuple[int, ...] = (4, 5, 6)
    bits: int = 22

    def present(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, bucket) pairs in `texts`, optionally filtered by `bucket_mask`."""
        codes, bounds = to_code_points(
            [f" {(text or '').lower()} " for text in texts.to_pylist()]
        )
        codes = np.maximum(codes, ord(" ")).astype(np.uint64)
        hashes, pairs_by_size = np.zeros_like(codes), []
        for size in range(1, max(self.sizes) + 1):
            last_codes = codes[size - 1 :]
            hashes = (hashes[: len(last_codes)] + last_codes) * HASH_MULTIPLIER
            if size in self.sizes:
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                starts = (
                    np.arange(len(buckets))
                    if bucket_mask is None
                    else np.flatnonzero(bucket_mask[buckets])
                )
                rows = np.searchsorted(bounds, starts, side="right") - 1
                pairs_by_size.append(
                    (rows << self.bits | buckets[starts])[
                        starts + size <= bounds[rows + 1]
                    ]
                )
        pairs = sorted_distinct(np.concatenate(pairs_by_size))
        return pairs >> self.bits, pairs & ((1 << self.bits) - 1)

    def among(
        self, texts: pa.Array, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `present`, but restricted to the sorted `buckets` and returning indices into that array."""
        bucket_mask = np.zeros(1 << self.bits, bool)
        bucket_mask[buckets] = True
        rows, matched_buckets = self.present(texts, bucket_mask)
        return rows, np.searchsorted(buckets, matched_buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are `intercept` plus the `weights` of the `buckets` its n-grams hash to."""

    ngrams: CharacterNgrams
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, and `predicted`, 1 if `score >= threshold`, else 0.

        Uses only the `text` column and requires no shuffle. Null or empty texts are scored from the intercept alone.
        """
        probability = chunked_udf(self._probabilities, "double", _CHUNK_BYTES)(
            make_valid_utf8("text")
        )
        return docs.withColumn("score", probability).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, features = self.ngrams.among(texts, self.buckets)
        log_odds = self.intercept + np.bincount(
            rows, self.weights[features], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0.0, -log_odds)))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel`, using all examples for both the n-gram counts and the fit.

    Rare n-grams can have large ratios by chance, and a long text contains thousands of them. A bucket is therefore
    selected as a feature only if its G statistic against the label is at least `min_evidence`. The number of buckets
    bounds the model size.
    """

    ngrams: CharacterNgrams = CharacterNgrams()
    smoothing: float = 1.0
    min_evidence: float = 10.0
    l2_penalty: float = 0.5
    max_iterations: int = 30

    def fit(self, examples: DataFrame, label: str = "toxic") -> ToxicityModel:
        """Fit a model on `text` and a 0/1 label. Rows with a null or any other label are dropped.

        Texts are deduplicated per label. If no feature separates the classes, for example when one class has no
        examples, the model has no features and scores every text 0.5.
        """
        labelled = examples.where(col(label).isin(0, 1))
        texts = labelled.select(
            make_valid_utf8("text").alias("text"), col(label).cast("int").alias("label")
        )
        with short_lived_shuffles(examples.sparkSession):
            examples = materialize(texts.distinct())
            buckets, ratios = self._log_count_ratios(examples)
        n_examples = examples.count()
        if not len(buckets):
            return ToxicityModel(self.ngrams, buckets, ratios, 0.0)
        # Standardising the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=self.l2_penalty / n_examples,
            maxIter=self.max_iterations,
            standardization=False,
        )
        # Each task sends a full gradient per iteration, so use no more tasks than the row count requires.
        n_tasks = max(
            examples.sparkSession.sparkContext.defaultParallelism,
            n_examples // _EXAMPLES_PER_TASK,
        )
        lr_model = estimator.fit(
            materialize(self._scaled_features(examples, buckets, ratios)).coalesce(
                n_tasks
            )
        )
        return ToxicityModel(
            self.ngrams,
            buckets,
            ratios * lr_model.coefficients.toArray(),
            lr_model.intercept,
        )

    def _log_count_ratios(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted buckets selected as features and their toxic-to-clean log-count ratios."""
        counts = materialize(self._bucket_counts(examples))
        total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
        if not (total_clean and total_toxic):
            return np.empty(0, np.int64), np.empty(0)
        priors = {
            "clean": total_clean / (total_clean + total_toxic),
            "toxic": total_toxic / (total_clean + total_toxic),
        }
        n_texts = col("clean") + col("toxic")
        g_stat = 2 * sum(
            zeroifnull(col(label) * log(col(label) / (n_texts * priors[label])))
            for label in priors
        )
        # Split the pseudocount in proportion to class size, so smoothing does not favour the minority class.
        clean, toxic = (
            col(label) / priors[label] + 2 * self.smoothing for label in priors
        )
        ratios = counts.where(g_stat >= self.min_evidence).select(
            "bucket", log(toxic / clean).alias("ratio")
        )
        selected = ratios.toArrow().sort_by("bucket")
        return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()

    def _bucket_counts(self, examples: DataFrame) -> DataFrame:
        """Count the `clean` and `toxic` texts that contain each `bucket`."""
        partial_counts = map_text_batches(
            examples, self._count_texts, "bucket long, clean int, toxic int"
        )
        return partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )

    def _count_texts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the clean and toxic texts that contain each bucket within one partition."""
        counts = np.zeros(2 << self.ngrams.bits, np.int32)
        for batch in rechunk_batches(batches, "text", _CHUNK_BYTES):
            rows, buckets = self.ngrams.present(batch["text"])
            np.add.at(
                counts, 2 * buckets + batch["label"].to_numpy()[rows], np.int32(1)
            )
        seen_buckets = np.flatnonzero(counts[0::2] | counts[1::2])
        clean, toxic = counts.reshape(-1, 2)[seen_buckets].T
        yield from pa.table(
            {"bucket": seen_buckets, "clean": clean, "toxic": toxic}
        ).to_batches(_COUNTS_PER_BATCH)

    def _scaled_features(
        self, examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
    ) -> DataFrame:
        def to_sparse_vectors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rechunk_batches(batches, "text", _CHUNK_BYTES):
                rows, features = self.ngrams.among(batch["text"], buckets)
                bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                vectors = to_struct_array(
                    type=np.zeros(batch.num_rows, np.int8),
                    size=np.full(batch.num_rows, len(buckets), np.int32),
                    indices=pa.ListArray.from_arrays(bounds, features.astype(np.int32)),
                    values=pa.ListArray.from_arrays(bounds, ratios[features]),
                )
                yield pa.record_batch({"label": batch["label"], "features": vectors})

        return map_text_batches(
            examples,
            to_sparse_vectors,
            StructType().add("label", "integer").add("features", VectorUDT()),
        )


def join_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Return `text` and the label for each document labelled 0 or 1. Conflicting labels resolve to toxic.

    If the labels are too large to broadcast, a bitmap filter on `doc_id` drops most unlabelled texts before the shuffle.
    """
    doc_labels = materialize(
        labels.where(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )
    texts = docs.select("doc_id", "text")
    if fits_broadcast(doc_labels):
        doc_labels = broadcast(doc_labels)
    else:
        texts, _ = BitmapFilter(doc_labels.select("doc_id")).split(
            texts, [col("doc_id")]
        )
    return texts.join(doc_labels, "doc_id").drop("doc_id")
