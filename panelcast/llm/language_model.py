"""Perplexity scoring with a hierarchical Pitman-Yor bigram language model (Teh 2006), fitted by Gibbs sampling.

In Chinese restaurant process terms, each *context* word has a restaurant. The tokens that follow it are the customers,
and their word types are the dishes. Each table is in turn a customer of one parent restaurant shared by all contexts,
whose base distribution is uniform over the training vocabulary plus one unknown word.

The model stores every word and bigram in the training text, so neither it nor its vocabulary is ever broadcast or
collected. Both stay in hash-partitioned blocks, which exchange the counts they need through shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, zeroifnull

from panelcast.cluster import materialize, short_lived_shuffles
from panelcast.llm import seating
from panelcast.llm.ngram_model import GibbsChain, NGramModel
from panelcast.llm.seating import PitmanYorPrior
from panelcast.llm.support.arrays import lengths_to_bounds, mix_hash, sorted_distinct
from panelcast.llm.support.documents import total_text_bytes
from panelcast.llm.support.lookup import BlockStore, align_lookup_results, sum_by_key
from panelcast.llm.support.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    unpack_payload_rows,
    pack_records,
    unpack_records,
)
from panelcast.llm.support.text import (
    rechunk_batches,
    hash_strings,
    map_text_batches,
    split_words,
)
from panelcast.sources.storage import temporary_shared_dir, overwrite_table

# Bytes of text per shard (the unit of tokenising, counting and scoring), and bytes of training text per model block.
SHARD_BYTES = 10 << 20
BLOCK_BYTES = 8 << 20

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class ParentTotals(NamedTuple):
    """The parent restaurant's total customer count (`orders`) and table count in one Gibbs sample."""

    orders: int
    tables: int


@dataclass(frozen=True)
class HierarchyParams:
    """Global model parameters: token count, vocabulary size and the prior for each level."""

    n_tokens: int
    n_words: int
    contexts: PitmanYorPrior
    parent: PitmanYorPrior

    def base_weight(self, totals: ParentTotals) -> float:
        """Return the parent weight that each word, including the unknown word, gets from the base distribution."""
        return self.parent.new_table(totals.tables) / (self.n_words + 1)

    def parent_probability(
        self, word_weight: np.ndarray, totals: ParentTotals
    ) -> np.ndarray:
        return (word_weight + self.base_weight(totals)) / (
            self.parent.strength + totals.orders
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted bigram model, made up of several Gibbs samples of the seating arrangement.

    `pairs` stores each bigram's `count` and its `tables` summed over the samples. `words` stores each word's `count`
    and, per sample, its `tables` as a context, its `orders` (customers in the parent) and its `parent_tables`.
    """

    hierarchy: HierarchyParams
    samples: tuple[ParentTotals, ...]
    words: BlockStore
    pairs: BlockStore

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each row, returning only `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

        `score` is the log10 probability of the text, with each token's probability averaged over the samples.
        `unigram_score` is the same under a baseline unigram model with add-0.5 smoothing. `n_known` counts the tokens
        seen in training. A null or empty text consists of just the end token.
        """
        texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
        with short_lived_shuffles(docs_df.sparkSession):
            tokenised_df = map_text_batches(texts_df, _pack_shards, _Shard.SCHEMA)
            shards_df = materialize(
                tokenised_df.withColumn("address", monotonically_increasing_id())
            )
            shard_store = BlockStore(
                shards_df, ShuffleRouter(max(shards_df.count(), 1))
            )
            pair_results_df = materialize(
                shard_store.look_up(
                    lambda row: sorted_distinct(_Shard.of(row).pair_keys()), self.pairs
                )
            )
        word_results_df = BlockStore(
            shards_df.select("address", "words"), shard_store.route
        ).look_up(_shard_vocabulary, self.words)
        lookup_results_df = _with_kind(pair_results_df, "pairs").union(
            _with_kind(word_results_df, "words")
        )
        scores_df = shard_store.meet(
            lookup_results_df,
            partial(_score_shard, self.hierarchy, self.samples),
            _SCORES_SCHEMA,
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


@dataclass(frozen=True)
class PitmanYorTrainer:
    """Fits a `PitmanYorModel`, discarding `burn_in` Gibbs sweeps and keeping the next `n_samples`.

    A sweep resamples the whole seating arrangement. It draws each restaurant's new-table rate and the parent's word
    distribution, given which all table counts are conditionally independent and are sampled in parallel. Each level's
    discount is estimated from how many of its dishes occur once and twice.

    `order` is the n-gram length, including the predicted token. Bigrams are stored in this module's packed blocks.
    Any other order produces an `NGramModel`, which uses plain tables and is several times slower.
    """

    strength: float = 1.0
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 42
    order: int = 2

    def fit(self, docs_df: DataFrame) -> PitmanYorModel | NGramModel:
        """Train on the `text` of every row, including duplicates. With empty input, every token has probability 1.

        Text is split on ASCII whitespace, with A to Z lowercased, and followed by one end token, which also serves as
        the context of the first word. Words and bigrams are identified by 64-bit hashes. The model depends only on
        the texts and the settings, not on row order or partitioning.
        """
        if (
            self.strength <= 0
            or self.burn_in < 0
            or self.n_samples < 1
            or self.order < 1
        ):
            raise ValueError(
                "strength, n_samples and order must be positive, and burn_in must not be negative"
            )
        spark = docs_df.sparkSession
        with temporary_shared_dir(spark) as temp_dir, short_lived_shuffles(spark):
            if self.order == 2:
                sampler = _GibbsSampler(docs_df.select("text"), self, temp_dir)
            else:
                sampler = GibbsChain(
                    docs_df.select("text"),
                    self.order,
                    self.strength,
                    self.seed,
                    temp_dir,
                )
            sweeps = [
                sampler.sweep(sweep_idx)
                for sweep_idx in range(self.burn_in + self.n_samples)
            ]
            return sampler.model(sweeps[self.burn_in :])


class _Shard(NamedTuple):
    """A batch of tokenised texts. `tokens` holds indices into `words`, the sorted hashes of the distinct words."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    SCHEMA = "doc_ids array<long>, lengths array<long>, words binary, parcel binary"

    @classmethod
    def from_texts(cls, texts: pa.Array) -> _Shard:
        split = split_words(pc.ascii_lower(texts))
        encoded = split.values.dictionary_encode()
        # Use the empty string as the end token, since it cannot be a real word.
        hashes = hash_strings([*encoded.dictionary.to_numpy(zero_copy_only=False), b""])
        words, word_indices = np.unique(hashes, return_inverse=True)
        tokens = np.insert(
            encoded.indices.to_numpy(), split.bounds[1:], len(hashes) - 1
        )
        return cls(words, word_indices.astype(np.int32)[tokens], split.counts + 1)

    @classmethod
    def of(cls, row: dict) -> _Shard:
        vocabulary = unpack_records(row["words"])
        token_ranks = unpack_records(row["parcel"])["rank"].to_numpy()
        rank_to_index = np.argsort(
            -vocabulary["count"].to_numpy(), kind="stable"
        ).astype(np.int32)
        return cls(
            vocabulary["key"].to_numpy(),
            rank_to_index[token_ranks],
            np.array(row["lengths"]),
        )

    def packed(self) -> dict:
        """Serialize the shard. Tokens are stored as frequency ranks, which are mostly small and compress well."""
        counts = np.bincount(self.tokens)
        ranks = np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32)
        return {
            "lengths": [self.lengths],
            "words": [pack_records(pa.table({"key": self.words, "count": counts}))],
            "parcel": [pack_records(pa.table({"rank": ranks[self.tokens]}))],
        }

    @property
    def contexts(self) -> np.ndarray:
        return np.roll(self.tokens, 1)

    def pair_keys(self) -> np.ndarray:
        """Return bigram keys: the word hash plus the rehashed context hash, so key and context determine the word."""
        return mix_hash(self.words)[self.contexts] + self.words[self.tokens]


class _SweepState(NamedTuple):
    """Sampler state after one sweep: table counts for repeated bigrams, per-word counts, and the parent totals."""

    seated: DataFrame
    words: DataFrame
    totals: ParentTotals


class _GibbsSampler:
    """Bigram Gibbs sampler. It starts with one table per bigram, and only repeated bigrams can have more."""

    def __init__(self, texts_df: DataFrame, training: PitmanYorTrainer, temp_dir: str):
        self._training, self._folder = training, temp_dir
        n_blocks = math.ceil((total_text_bytes(texts_df) + 1) / BLOCK_BYTES)
        # Text has several times fewer distinct words than bigrams, so words need fewer blocks.
        self._to_pairs, self._to_words = pair_router, word_router = ShuffleRouter(
            n_blocks
        ), ShuffleRouter(math.ceil(n_blocks / 3))
        pair_counts_df = overwrite_table(
            pair_router.deliver(
                map_text_batches(
                    texts_df, partial(_send_pairs, pair_router), PAYLOAD_SCHEMA
                )
            )
            .groupBy("address")
            .applyInArrow(
                lambda payloads: _count_pairs(word_router, payloads),
                f"{PAYLOAD_SCHEMA}, kind string",
            ),
            f"{temp_dir}/pairs",
            partition_by=["kind"],
        )
        self._single = _filter_by_kind(pair_counts_df, "single")
        self._repeated = _filter_by_kind(pair_counts_df, "repeated")
        total_cols = (
            "count",
            "orders",
            "parent_tables",
            "pairs_once",
            "pairs_twice",
            "words_once",
            "words_twice",
        )
        grouped_updates = word_router.deliver(
            _filter_by_kind(pair_counts_df, "words")
        ).groupBy("address")
        self._initial, sums = self._store_words(
            grouped_updates.applyInArrow(_count_words, _block_schema(total_cols)),
            "words",
        )
        self._words = self._initial
        self._totals = ParentTotals(sums["orders"], sums["parent_tables"])
        priors = (
            PitmanYorPrior.estimated(
                sums[f"{level}_once"], sums[f"{level}_twice"], training.strength
            )
            for level in ("pairs", "words")
        )
        self._hierarchy = HierarchyParams(sums["count"], sums["parent_tables"], *priors)

    def sweep(self, sweep_idx: int) -> _SweepState:
        step = _SweepStep(
            self._hierarchy,
            self._totals,
            self._to_words,
            self._training.seed,
            sweep_idx,
        )
        repeated_store = BlockStore(self._repeated, self._to_pairs)
        lookup_results_df = repeated_store.look_up(
            _pair_block_vocabulary, BlockStore(self._words, self._to_words)
        )
        sampled_df = overwrite_table(
            repeated_store.meet(
                lookup_results_df, step.seat_contexts, f"{PAYLOAD_SCHEMA}, kind string"
            ),
            f"{self._folder}/seated_{sweep_idx}",
        )
        word_updates_df = self._to_words.deliver(_filter_by_kind(sampled_df, "words"))
        schema = _block_schema(("orders", "parent_tables"))
        self._words, sums = self._store_words(
            BlockStore(self._initial, self._to_words).meet(
                word_updates_df, step.seat_parent, schema
            ),
            f"words_{sweep_idx}",
        )
        self._totals = ParentTotals(sums["orders"], sums["parent_tables"])
        return _SweepState(
            _filter_by_kind(sampled_df, "tables"), self._words, self._totals
        )

    def model(self, sweeps: list[_SweepState]) -> PitmanYorModel:
        pair_parts = [
            ("single", self._single),
            ("repeated", self._repeated),
            *(("tables", s.seated) for s in sweeps),
        ]
        pairs_df = reduce(
            DataFrame.union, (_with_kind(df, kind) for kind, df in pair_parts)
        )
        words_df = reduce(
            DataFrame.union,
            (_with_kind(s.words, sample_idx) for sample_idx, s in enumerate(sweeps)),
        )
        return PitmanYorModel(
            self._hierarchy,
            tuple(sweep.totals for sweep in sweeps),
            BlockStore(
                materialize(
                    words_df.groupBy("address").applyInArrow(
                        _merge_words, PAYLOAD_SCHEMA
                    )
                ),
                self._to_words,
            ),
            BlockStore(
                materialize(
                    pairs_df.groupBy("address").applyInArrow(
                        _merge_pairs, PAYLOAD_SCHEMA
                    )
                ),
                self._to_pairs,
            ),
        )

    def _store_words(
        self, blocks_df: DataFrame, table_name: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Write the word blocks, and return them with the sums of their per-block total columns."""
        stored_df = overwrite_table(blocks_df, f"{self._folder}/{table_name}")
        sums = stored_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in stored_df.columns[2:])
        ).first()
        return stored_df.select("address", "parcel"), sums.asDict()


@dataclass(frozen=True)
class _SweepStep:
    """The two executor-side phases of a Gibbs sweep. `totals` comes from the previous sweep."""

    hierarchy: HierarchyParams
    totals: ParentTotals
    to_words: ShuffleRouter
    seed: int
    number: int

    def seat_contexts(self, row: dict, lookup_results: pa.Table) -> pa.Table:
        """Sample table counts for a block of repeated bigrams, and emit per-word counts of tables beyond the first."""
        pairs, (context_prior, parent_prior) = unpack_records(row["parcel"]), (
            self.hierarchy.contexts,
            self.hierarchy.parent,
        )
        words, (context_idx, word_idx) = _distinct_words(pairs)
        word_stats = align_lookup_results(
            lookup_results, len(words), ("tables", "orders", "parent_tables")
        )
        gamma_shape = (
            context_prior.new_table(word_stats["tables"]) / context_prior.discount
        )
        new_table_rate = context_prior.discount * seating.sample_gamma(
            gamma_shape, self._draws(words, 0)
        )
        word_weight = seating.sample_gamma(
            word_stats["orders"] - parent_prior.discount * word_stats["parent_tables"],
            self._draws(words, 1),
        )
        new_table_weight = (
            new_table_rate[context_idx]
            * self.hierarchy.parent_probability(word_weight, self.totals)[word_idx]
        )
        tables = seating.sample_table_counts(
            pairs["count"].to_numpy(),
            new_table_weight,
            context_prior.discount,
            self._draws(pairs["key"].to_numpy(), 2),
        )
        deltas = {
            "tables": _sum_by_word(context_idx, tables - 1, words),
            "orders": _sum_by_word(word_idx, tables - 1, words),
        }
        word_updates = pa.table({"key": words} | deltas).filter(
            deltas["tables"] + deltas["orders"] > 0
        )
        return _pack_block_and_updates(
            row["address"],
            {"tables": pa.table({"tables": tables})},
            self.to_words,
            word_updates,
        )

    def seat_parent(self, row: dict, word_updates: pa.Table) -> pa.Table:
        """Add the extra tables to a word block's initial counts, and sample the parent restaurant's table counts."""
        words = sum_by_key(
            unpack_records(row["parcel"]),
            *([unpack_payload_rows(word_updates)] if word_updates.num_rows else []),
        )
        parent_customers = words["orders"].to_numpy()
        seeds = self._draws(words["key"].to_numpy(), 3)
        new_table_weight = np.full(
            len(parent_customers), self.hierarchy.base_weight(self.totals)
        )
        tables = seating.sample_table_counts(
            parent_customers, new_table_weight, self.hierarchy.parent.discount, seeds
        )
        words = words.drop_columns("parent_tables").append_column(
            "parent_tables", [tables]
        )
        return _pack_block(
            row["address"],
            words,
            orders=parent_customers.sum(),
            parent_tables=tables.sum(),
        )

    def _draws(self, keys: np.ndarray, stream_id: int) -> np.ndarray:
        return mix_hash(keys, mix_hash([self.seed], self.number, stream_id))


def _send_pairs(
    router: ShuffleRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, "text", SHARD_BYTES):
        shard = _Shard.from_texts(batch["text"])
        keys, first_idx, counts = np.unique(
            shard.pair_keys(), return_index=True, return_counts=True
        )
        pairs = pa.table(
            {
                "key": keys,
                "context": shard.words[shard.contexts[first_idx]],
                "count": counts,
            }
        )
        yield router.send(pairs, router.address_of(keys))


def _count_pairs(word_router: ShuffleRouter, payloads: pa.Table) -> pa.Table:
    """Aggregate a block's bigram counts, split singletons from repeated bigrams, and emit per-word partial counts."""
    pairs = sum_by_key(unpack_payload_rows(payloads), carry=("context",))
    counts, (words, (context_idx, word_idx)) = pairs[
        "count"
    ].to_numpy(), _distinct_words(pairs)
    word_updates = {
        "key": words,
        "count": _sum_by_word(word_idx, counts, words),
        "tables": _sum_by_word(context_idx, None, words),
        "orders": _sum_by_word(word_idx, None, words),
        "pairs_once": _sum_by_word(word_idx, counts == 1, words),
        "pairs_twice": _sum_by_word(word_idx, counts == 2, words),
    }
    records_by_kind = {
        "single": pairs.select(["key"]).filter(counts == 1),
        "repeated": pairs.filter(counts > 1),
    }
    return _pack_block_and_updates(
        payloads["address"][0].as_py(),
        records_by_kind,
        word_router,
        pa.table(word_updates),
    )


def _count_words(payloads: pa.Table) -> pa.Table:
    """Build the initial word block and its totals, with one table per bigram and one parent table per word."""
    words = sum_by_key(unpack_payload_rows(payloads))
    words = words.append_column("parent_tables", [np.ones(words.num_rows, np.int64)])
    rare_pair_cols = ("pairs_once", "pairs_twice")
    parent_customers = words["orders"].to_numpy()
    totals = {
        name: words[name].to_numpy().sum()
        for name in ("count", "orders", "parent_tables", *rare_pair_cols)
    }
    totals |= {
        "words_once": (parent_customers == 1).sum(),
        "words_twice": (parent_customers == 2).sum(),
    }
    return _pack_block(
        payloads["address"][0].as_py(),
        words.drop_columns(list(rare_pair_cols)),
        **totals,
    )


def _merge_pairs(rows: pa.Table) -> pa.Table:
    singletons, repeated, samples = (
        rows.filter(pc.equal(rows["kind"], kind))
        for kind in ("single", "repeated", "tables")
    )
    singletons = unpack_payload_rows(singletons)
    repeated = unpack_payload_rows(repeated).drop_columns("context")
    ones = np.ones(singletons.num_rows, np.int64)
    tables = unpack_payload_rows(samples)["tables"].to_numpy()
    singletons = singletons.append_column("count", [ones]).append_column(
        "tables", [samples.num_rows * ones]
    )
    repeated = repeated.append_column(
        "tables", [tables.reshape(samples.num_rows, -1).sum(axis=0)]
    )
    return _pack_block(rows["address"][0].as_py(), sum_by_key(singletons, repeated))


def _merge_words(rows: pa.Table) -> pa.Table:
    columns = {}
    for row in rows.sort_by("kind").to_pylist():
        words = unpack_records(row["parcel"])
        columns |= {"key": words["key"], "count": words["count"]}
        columns |= dict(
            zip(
                _sample_columns(row["kind"]),
                words.select(["tables", "orders", "parent_tables"]).columns,
            )
        )
    return _pack_block(rows["address"][0].as_py(), pa.table(columns))


def _pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, "text", SHARD_BYTES):
        doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
        yield pa.record_batch(
            {"doc_ids": doc_ids} | _Shard.from_texts(batch["text"]).packed()
        )


def _score_shard(
    hierarchy: HierarchyParams,
    samples: tuple[ParentTotals, ...],
    row: dict,
    lookup_results: pa.Table,
) -> pa.Table:
    shard = _Shard.of(row)
    context_prior = hierarchy.contexts
    pair_results, word_results = (
        lookup_results.filter(pc.equal(lookup_results["kind"], kind))
        for kind in ("pairs", "words")
    )
    keys, pair_idx = np.unique(shard.pair_keys(), return_inverse=True)
    pair_stats = align_lookup_results(pair_results, len(keys), ("count", "tables"))
    sample_cols = [_sample_columns(sample_idx) for sample_idx in range(len(samples))]
    word_stats = align_lookup_results(
        word_results,
        len(shard.words),
        ["count", *(name for names in sample_cols for name in names)],
    )

    # A token either joins an existing table for its word or opens a new one. Sum both weights over the samples.
    weight = (
        len(samples) * pair_stats["count"]
        - context_prior.discount * pair_stats["tables"]
    )[pair_idx]
    for totals, names in zip(samples, sample_cols):
        tables, parent_customers, parent_tables = (word_stats[name] for name in names)
        parent_prob = hierarchy.parent_probability(
            parent_customers - hierarchy.parent.discount * parent_tables, totals
        )
        weight += (
            context_prior.new_table(tables)[shard.contexts] * parent_prob[shard.tokens]
        )
    # Every token is the context of exactly one token, so a word's count is also its restaurant's customer count.
    weight /= (len(samples) * (context_prior.strength + word_stats["count"]))[
        shard.contexts
    ]
    unigram_prob = (word_stats["count"] + 0.5) / (
        hierarchy.n_tokens + 0.5 * (hierarchy.n_words + 1)
    )

    sum_per_doc = partial(
        np.add.reduceat, indices=lengths_to_bounds(shard.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": shard.lengths,
            "n_known": sum_per_doc(np.sign(word_stats["count"])[shard.tokens]),
            "unigram_score": sum_per_doc(np.log10(unigram_prob)[shard.tokens]),
            "score": sum_per_doc(np.log10(weight)),
        }
    )


def _sample_columns(sample_idx: int) -> tuple[str, str, str]:
    return f"tables_{sample_idx}", f"orders_{sample_idx}", f"parent_tables_{sample_idx}"


def _shard_vocabulary(row: dict) -> np.ndarray:
    return unpack_records(row["words"])["key"].to_numpy()


def _pair_block_vocabulary(row: dict) -> np.ndarray:
    return _distinct_words(unpack_records(row["parcel"]))[0]


def _distinct_words(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word hashes in `pairs`, and the indices of each bigram's context and target word."""
    contexts = pairs["context"].to_numpy()
    return np.unique(
        np.stack([contexts, pairs["key"].to_numpy() - mix_hash(contexts)]),
        return_inverse=True,
    )


def _sum_by_word(
    word_indices: np.ndarray, weights: np.ndarray | None, words: np.ndarray
) -> np.ndarray:
    return np.bincount(word_indices, weights, len(words)).astype(np.int64)


def _pack_block(address: int, records: pa.Table, **extra_cols) -> pa.Table:
    return pa.Table.from_pylist(
        [{"address": address, "parcel": pack_records(records)} | extra_cols]
    )


def _block_schema(total_cols: Iterable[str]) -> str:
    return ", ".join([PAYLOAD_SCHEMA, *(f"{name} long" for name in total_cols)])


def _pack_block_and_updates(
    address: int,
    records_by_kind: dict[str, pa.Table],
    word_router: ShuffleRouter,
    word_updates: pa.Table,
) -> pa.Table:
    """Pack payloads tagged by `kind`: the bigram block's records at `address`, and routed word updates as `words`."""
    update_payloads = pa.table(
        word_router.send(
            word_updates, word_router.address_of(word_updates["key"].to_numpy())
        )
    )
    update_payloads = update_payloads.append_column(
        "kind", pa.repeat("words", update_payloads.num_rows)
    )
    return pa.concat_tables(
        [
            update_payloads,
            *(
                _pack_block(address, records, kind=kind)
                for kind, records in records_by_kind.items()
            ),
        ]
    )


def _with_kind(payloads_df: DataFrame, kind: str | int) -> DataFrame:
    return payloads_df.withColumn("kind", lit(kind))


def _filter_by_kind(payloads_df: DataFrame, kind: str) -> DataFrame:
    return payloads_df.where(col("kind") == kind).drop("kind")
