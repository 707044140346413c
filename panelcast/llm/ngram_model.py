"""Hierarchical Pitman-Yor n-gram model of arbitrary order, stored as one DataFrame of dishes per level.

Terminology follows the Chinese restaurant process. At level k, a restaurant is a context of k - 1 tokens and a dish is
a token observed after it. Each of the dish's tables is a customer of its `parent` dish: the same token with the
context shortened by one word. Level 1 has a single restaurant with a uniform base distribution. Counts are aggregated
up the levels, and probabilities are propagated down through skew-aware joins that split a frequent context or parent
across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.cluster import materialize, short_lived_shuffles
from panelcast.llm import seating
from panelcast.llm.seating import PitmanYorPrior
from panelcast.llm.support.arrays import lengths_to_bounds, mix_hash, segment_ids
from panelcast.llm.support.text import (
    rechunk_batches,
    hash_strings,
    map_text_batches,
    to_struct_array,
    split_words,
)
from panelcast.operators.joins import lookup_join
from panelcast.sources.storage import temporary_shared_dir, overwrite_table

_KEYS = ("dish", "restaurant", "parent")


class NGramLevel(NamedTuple):
    """One model level: `customers_<s>` and `tables_<s>` per dish and restaurant for sample s, and `count` per dish."""

    prior: PitmanYorPrior
    dishes: DataFrame
    restaurants: DataFrame


@dataclass(frozen=True)
class NGramModel:
    """Seating samples for `n_tokens` training tokens (`n_words` distinct), with levels ordered by context length."""

    n_tokens: int
    n_words: int
    n_samples: int
    levels: tuple[NGramLevel, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents as in `PitmanYorModel.score`, looking up each distinct n-gram only once."""
        spark, order = docs.sparkSession, len(self.levels)
        indexed_docs = docs.select(
            monotonically_increasing_id().alias("row"),
            col("doc_id").cast("bigint"),
            "text",
        )
        with temporary_shared_dir(spark) as temp_dir, short_lived_shuffles(spark):
            tokens = overwrite_table(
                _explode_tokens(indexed_docs, order), f"{temp_dir}/tokens"
            )
            predictions = self._predict(
                _count_dishes(tokens, order, temp_dir), temp_dir
            )
            mean_prob = (
                sum(col(f"inherited_{sample}") for sample in range(self.n_samples))
                / self.n_samples
            )
            ngram_scores = predictions.select(
                col("parent").alias("dish"),
                "word_count",
                log10(mean_prob).alias("score"),
            )
            unigram_prob = (col("word_count") + 0.5) / (
                self.n_tokens + 0.5 * (self.n_words + 1)
            )
            scores = materialize(
                lookup_join(
                    tokens.select("row", "doc_id", _ngram_key(0, order).alias("dish")),
                    ngram_scores,
                    ["dish"],
                )
                .groupBy("row", "doc_id")
                .agg(
                    count("*").alias("n_tokens"),
                    count_if(col("word_count") > 0).alias("n_known"),
                    F.sum(log10(unigram_prob)).alias("unigram_score"),
                    F.sum("score").alias("score"),
                )
            )
        return scores.drop("row").withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _predict(self, query_levels: Sequence[DataFrame], work_dir: str) -> DataFrame:
        """Return per-sample probabilities and the word count for each queried last-level dish, keyed by `parent`."""
        samples = range(self.n_samples)
        parent_probs = None
        for depth, (dishes, (prior, trained_dishes, restaurants)) in enumerate(
            zip(query_levels, self.levels)
        ):
            discounted = [
                _sample_count("customers", s)
                - prior.discount * _sample_count("tables", s)
                for s in samples
            ]
            df = dishes.select(*_KEYS).join(trained_dishes, "dish", "left")
            df = df.select(
                *_KEYS,
                zeroifnull("count").alias("count"),
                array(*discounted).alias("own"),
            )
            df = lookup_join(df, restaurants, ["restaurant"], "left")
            if parent_probs is None:
                uniform = {
                    f"inherited_{s}": lit(1 / (self.n_words + 1)) for s in samples
                }
                df = df.withColumns({"word_count": col("count"), **uniform})
            else:
                df = lookup_join(df, parent_probs, ["parent"])
            probabilities = {
                f"inherited_{s}": (
                    col("own")[s]
                    + prior.new_table(_sample_count("tables", s))
                    * col(f"inherited_{s}")
                )
                / (prior.strength + _sample_count("customers", s))
                for s in samples
            }
            df = df.withColumns(probabilities).select(
                col("dish").alias("parent"), "word_count", *probabilities
            )
            parent_probs = overwrite_table(df, f"{work_dir}/predicted_{depth}")
        return parent_probs


class GibbsChain:
    """Gibbs sampler over all levels that writes every seating arrangement under `work_dir`.

    Each dish is initialised with `customers ** discount` tables, matching the growth rate of the process. Starting
    from one table per dish, a three-level model needs about twice as many sweeps to converge. A restaurant's backoff
    weight is sampled, but its split across words uses the expected value.
    """

    def __init__(
        self, texts: DataFrame, order: int, strength: float, seed: int, work_dir: str
    ):
        self._spark = texts.sparkSession
        self._seed = seed
        self._folder = work_dir
        dish_counts = _count_dishes(_explode_tokens(texts, order), order, work_dir)
        counts_of_counts = (
            count_if(col("customers") == frequency) for frequency in (1, 2)
        )
        aggregations = zeroifnull(F.sum("count")), count("*"), *counts_of_counts
        level_stats = [dishes.agg(*aggregations).first() for dishes in dish_counts]
        self._n_tokens, self._n_words = level_stats[0][:2]
        self._priors = [
            PitmanYorPrior.estimated(*stats[2:], strength) for stats in level_stats
        ]
        self._levels = self._seat_upwards(dish_counts, _RandomDraws.seated_by_rate, 0)

    def sweep(self, iteration: int) -> list[DataFrame]:
        """Sample each restaurant's word distribution top-down, then resample all table counts bottom-up."""
        with temporary_shared_dir(self._spark) as temp_dir:
            self._levels = self._seat_upwards(
                self._offers(iteration + 1, temp_dir),
                _RandomDraws.seated,
                iteration + 1,
            )
        return self._levels

    def model(self, sweeps: Sequence[list[DataFrame]]) -> NGramModel:
        sample_aggs = [
            F.sum(when(col("sample") == sample, col(name))).alias(f"{name}_{sample}")
            for sample in range(len(sweeps))
            for name in ("customers", "tables")
        ]
        levels = []
        for prior, seatings in zip(self._priors, zip(*sweeps)):
            samples_df = reduce(
                DataFrame.union,
                (df.withColumn("sample", lit(n)) for n, df in enumerate(seatings)),
            )
            dishes = materialize(
                samples_df.groupBy("dish", "restaurant", "count").agg(*sample_aggs)
            )
            restaurants = dishes.groupBy("restaurant").agg(
                *(F.sum(name).alias(name) for name in dishes.columns[3:])
            )
            levels.append(
                NGramLevel(prior, dishes.drop("restaurant"), materialize(restaurants))
            )
        return NGramModel(self._n_tokens, self._n_words, len(sweeps), tuple(levels))

    def _offers(self, step: int, work_dir: str) -> list[DataFrame]:
        """Return each level's dishes with `appeal`, the new-table weight given the samples for all shorter contexts."""
        weighted_levels, parent_probs = [], None
        for depth, dishes in enumerate(self._levels):
            totals = dishes.groupBy("restaurant").agg(
                F.sum("tables").alias("tables"), F.sum("weight").alias("weight")
            )
            restaurants = overwrite_table(
                self._draws(depth, step).of_restaurants(totals),
                f"{work_dir}/restaurants_{depth}",
            )
            df = lookup_join(dishes.drop("tables"), restaurants, ["restaurant"])
            if parent_probs is None:
                df = df.withColumn("inherited", lit(1 / (self._n_words + 1)))
            else:
                df = lookup_join(df, parent_probs, ["parent"])
            df = df.select(
                *_KEYS,
                "count",
                "customers",
                (col("readiness") * col("inherited")).alias("appeal"),
                (
                    (col("weight") + col("unserved") * col("inherited")) / col("total")
                ).alias("inherited"),
            )
            if depth + 1 < len(self._levels):
                df = overwrite_table(df, f"{work_dir}/offers_{depth}")
                parent_probs = df.select(col("dish").alias("parent"), "inherited")
            weighted_levels.append(df.drop("inherited"))
        return weighted_levels

    def _seat_upwards(
        self,
        levels: Sequence[DataFrame],
        assign_tables: Callable[[_RandomDraws, DataFrame], DataFrame],
        step: int,
    ) -> list[DataFrame]:
        """Assign table counts from the longest contexts first, since their tables are the parent level's customers."""
        seatings = []
        for depth, df in reversed(list(enumerate(levels))):
            if seatings:
                customer_counts = (
                    seatings[0]
                    .groupBy(col("parent").alias("dish"))
                    .agg(F.sum("tables").alias("customers"))
                )
                df = df.drop("customers").join(customer_counts, "dish")
            draws = self._draws(depth, step)
            seatings.insert(
                0,
                overwrite_table(
                    draws.weighed(assign_tables(draws, df)),
                    f"{self._folder}/seated_{depth}_{step}",
                ),
            )
        return seatings

    def _draws(self, depth: int, step: int) -> _RandomDraws:
        return _RandomDraws(self._priors[depth], (self._seed, depth, step))


@dataclass(frozen=True)
class _RandomDraws:
    """Random draws for one level in one sweep, seeded by `occasion` and a row key so task retries are deterministic."""

    prior: PitmanYorPrior
    occasion: tuple[int, ...]

    def of_restaurants(self, totals: DataFrame) -> DataFrame:
        """Sample each restaurant's new-table rate (`readiness`), backoff weight (`unserved`) and `total` weight."""

        def draw(keys: pa.Array, tables: pa.Array) -> pa.Array:
            shape = self.prior.new_table(tables.to_numpy())
            discount = self.prior.discount
            new_table_rate = discount * seating.sample_gamma(
                shape / discount, self._hashes(keys, 0)
            )
            return to_struct_array(
                readiness=new_table_rate,
                unserved=seating.sample_gamma(shape, self._hashes(keys, 1)),
            )

        sampled = totals.withColumn(
            "drawn",
            arrow_udf(draw, "readiness double, unserved double")(
                "restaurant", "tables"
            ),
        )
        return sampled.select(
            "restaurant",
            "drawn.*",
            (col("weight") + col("drawn.unserved")).alias("total"),
        )

    def seated(self, dishes: DataFrame) -> DataFrame:
        """Sample each dish's `tables` count from its new-table weight (`appeal`), then drop that column."""

        def draw(keys: pa.Array, customers: pa.Array, weights: pa.Array) -> pa.Array:
            hashes = self._hashes(keys, 2)
            return pa.array(
                seating.sample_table_counts(
                    customers.to_numpy(),
                    weights.to_numpy(),
                    self.prior.discount,
                    hashes,
                )
            )

        return dishes.withColumn(
            "tables", arrow_udf(draw, "long")("dish", "customers", "appeal")
        ).drop("appeal")

    def seated_by_rate(self, dishes: DataFrame) -> DataFrame:
        return dishes.withColumn(
            "tables", rint(F.pow("customers", self.prior.discount)).cast("bigint")
        )

    def weighed(self, dishes: DataFrame) -> DataFrame:
        """Add a sampled `weight` per dish. Normalised by the restaurant's total, the weights are a Dirichlet sample."""

        def draw(keys: pa.Array, shape: pa.Array) -> pa.Array:
            return pa.array(
                seating.sample_gamma(shape.to_numpy(), self._hashes(keys, 3))
            )

        shape = col("customers") - self.prior.discount * col("tables")
        return dishes.withColumn("weight", arrow_udf(draw, "double")("dish", shape))

    def _hashes(self, keys: pa.Array, stream_id: int) -> np.ndarray:
        return mix_hash(keys.to_numpy(), mix_hash([stream_id], *self.occasion))


def _explode_tokens(df: DataFrame, order: int) -> DataFrame:
    """Explode `text` into one row per token, with its hash as `word_0` and the k-th previous token's as `word_<k>`.

    Other columns are passed through. Contexts at the start of a text are padded with end tokens.
    """
    passthrough_cols, (end_token,) = df.drop("text").columns, hash_strings([b""])

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]))
            tokens, text_ids = np.insert(
                words.hashes(), words.bounds[1:], end_token
            ), segment_ids(words.counts + 1)
            positions = (
                np.arange(len(tokens)) - lengths_to_bounds(words.counts + 1)[text_ids]
            )
            columns = {name: batch[name].take(text_ids) for name in passthrough_cols}
            for lag, name in enumerate(_words(0, order)):
                columns[name] = np.where(
                    positions >= lag, np.roll(tokens, lag), end_token
                ).view(np.int64)
            yield pa.record_batch(columns)

    return map_text_batches(
        df,
        tokenize,
        ", ".join(f"{name} long" for name in (*passthrough_cols, *_words(0, order))),
    )


def _count_dishes(tokens: DataFrame, order: int, work_dir: str) -> list[DataFrame]:
    """Return each level's distinct dishes with their keys, `count`, and `customers` assuming one table per dish."""
    levels = []
    ngrams = tokens.withColumn("count", lit(1))
    for size in range(order, 0, -1):
        counts = ngrams.groupBy(_words(0, size)).agg(
            F.sum("count").alias("count"), count("*").alias("customers")
        )
        ngrams = overwrite_table(counts, f"{work_dir}/grams_{size}")
        keys = dict(
            zip(
                _KEYS,
                (_ngram_key(0, size), _ngram_key(1, size), _ngram_key(0, size - 1)),
            )
        )
        levels.insert(0, ngrams.withColumns(keys).select(*_KEYS, "count", "customers"))
    return levels


def _words(min_lag: int, size: int) -> list[str]:
    return [f"word_{lag}" for lag in range(min_lag, size)]


def _ngram_key(min_lag: int, size: int) -> Column:
    return xxhash64(lit(size), *_words(min_lag, size))


def _sample_count(name: str, sample: int) -> Column:
    """Return a count column for one sample, defaulting to 0 for dishes or restaurants unseen in training."""
    return zeroifnull(col(f"{name}_{sample}"))
