"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al. 2015).

Each vector is randomly rotated and hashed to its nearest signed axis. Vectors at a small angle usually share that
axis, or the axis of one is among the next nearest axes of the other. Chance collisions are filtered out by a short
SimHash sketch before any embedding is replicated, and the remaining candidate pairs are verified by cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    exists,
    forall,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from panelcast.cluster import materialize, task_count
from panelcast.llm.support.arrays import mix_hash, run_bounds
from panelcast.llm.support.components import contract_to_stars, propagate_minimum
from panelcast.llm.support.documents import expand_struct, annotate_rows
from panelcast.llm.support.text import chunked_udf, to_struct_array
from panelcast.llm.support.tiles import compare_in_tiles, tile_extents

VECTORS_PER_BLOCK = 512
SKETCHES_PER_BLOCK = 2048

# SimHash sketch columns, number of bits (one per random hyperplane), and false negative rate of the sketch filter.
_SKETCH = ("sketch_low", "sketch_high")
_SKETCH_BITS = 128
_SKETCH_MISSES = 1e-6

# Batch sizes: vector components per rotation, and rows per cosine similarity matrix multiplication.
_CHUNK_COMPONENTS = 1 << 13
_ROWS_PER_MATMUL = 128


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH index with `n_tables` hash tables, `n_hashes` hashes per bucket key and `n_probes` probes per table.

    With 64 dimensions the defaults give over 99% recall at cosine similarity 0.95, with two million buckets per table.
    Each extra hash multiplies the bucket count by twice the dimension and requires more tables for the same recall.
    """

    n_tables: int = 12
    n_hashes: int = 3
    n_probes: int = 6
    seed: int = 42

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket keys by table, then by probe cost. A table's first key is the primary bucket."""
        rotated = self._rotated(vectors)
        axis_scores = np.concatenate([rotated, -rotated], axis=-1)
        top_axes = _smallest_k_indices(-axis_scores, self.n_probes)
        top_scores = np.take_along_axis(axis_scores, top_axes, axis=-1)
        # The further an axis scores below the best one, the less likely a neighbour is to hash to it.
        axis_costs = (top_scores[..., :1] - top_scores) ** 2
        shape = (len(vectors), self.n_tables, -1)
        keys = np.tile(
            mix_hash(np.arange(self.n_tables), vectors.shape[1]), len(vectors)
        ).reshape(shape)
        costs = np.zeros(keys.shape)
        for hash_idx in range(self.n_hashes):
            keys = mix_hash(keys[..., None], top_axes[:, :, hash_idx, None]).reshape(
                shape
            )
            costs = (costs[..., None] + axis_costs[:, :, hash_idx, None]).reshape(shape)
            best = _smallest_k_indices(costs, self.n_probes)
            keys = np.take_along_axis(keys, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return keys.view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's SimHash sketch as 64-bit words. Two rows differ in a bit with probability angle / pi."""
        hyperplanes = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each row for every table and hash, using three rounds of random sign flips and Hadamard transforms."""
        padded_dim = 1 << (max(vectors.shape[1], self.n_probes, 16) - 1).bit_length()
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (3, padded_dim, self.n_tables, self.n_hashes, 1)
        )
        rotated = np.pad(
            vectors.T, ((0, padded_dim - vectors.shape[1]), (0, 0))
        ).astype(np.float32)[:, None, None]
        for sign_flips in signs.astype(np.float32):
            rotated = hadamard_transform(rotated * sign_flips)
        return np.ascontiguousarray(rotated.swapaxes(0, 3))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    for stage in range(len(values).bit_length() - 1):
        low, high = values.reshape(1 << stage, 2, -1).swapaxes(0, 1)
        values = np.stack([low + high, low - high], axis=1).reshape(values.shape)
    return values


def link_near_duplicates(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    index: CrossPolytopeLSH = CrossPolytopeLSH(),
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows that collide in the LSH index and have cosine similarity >= `min_cosine`.

    Adds `n_links`, the number of other vectors linked directly; `component_id`, the smallest id in the row's connected
    component; and `kept`, whether that id is the row's own. Similarities are computed in double precision, and
    identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, nor are vectors of different lengths. Rows with the same id (including null) and the same vector
    count as one.
    """
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < float("inf")) & exists(
        embedding, lambda x: x != 0
    )
    distinct_df = (
        vectors_df.where(is_valid)
        .groupBy("embedding")
        .agg(
            F.min("vec_id").alias("component_id"),
            count_distinct(struct("vec_id")).alias("copies"),
        )
        .repartition(task_count(vectors_df.sparkSession), "embedding")
        .sortWithinPartitions("embedding")
        .withColumn("node", monotonically_increasing_id())
    )
    hash_schema = ", ".join(["keys array<long>", *(f"{name} long" for name in _SKETCH)])
    hash_udf = chunked_udf(partial(_hashes, index), hash_schema, _CHUNK_COMPONENTS)
    nodes_df = materialize(expand_struct(distinct_df, hash_udf(embedding)))
    # Order tiles by content hash so that the pairs found do not depend on partitioning.
    ranked_df = nodes_df.drop("component_id", *_SKETCH).withColumn(
        "rank", xxhash64(embedding)
    )
    candidates_df = materialize(_candidate_probes(nodes_df, index, min_cosine)).join(
        ranked_df, "node"
    )
    verify_fn = partial(_verify_tiles, index, min_cosine)
    verified_df = materialize(
        compare_in_tiles(
            candidates_df,
            ["rank", "node"],
            VECTORS_PER_BLOCK,
            verify_fn,
            "node long, parent long, n_links long",
        )
    )
    edges_df = verified_df.where(col("node") != col("parent"))
    duplicates_df = (
        nodes_df.select("node", "embedding", "copies")
        .join(
            verified_df.groupBy("node").agg(F.sum("n_links").alias("n_others")),
            "node",
            "left",
        )
        .join(
            propagate_minimum(
                nodes_df.select("node", "component_id"), edges_df, "component_id"
            ),
            "node",
        )
        .select(
            "embedding",
            (zeroifnull("n_others") + col("copies") - 1).alias("n_links"),
            "component_id",
        )
        .where(col("n_links") > 0)
    )

    def build_annotation(duplicate: Column) -> Column:
        component_id = coalesce(duplicate["component_id"], "vec_id")
        is_kept = component_id.eqNullSafe(col("vec_id")).alias("kept")
        return struct(
            zeroifnull(duplicate["n_links"]).alias("n_links"),
            component_id.alias("component_id"),
            is_kept,
        )

    return annotate_rows(
        vectors_df, duplicates_df, {"embedding": embedding}, build_annotation
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values along the last axis, smallest first. Ties go to the lower index."""
    values, indices = values.copy(), []
    for _ in range(k):
        indices.append(values.argmin(axis=-1, keepdims=True))
        np.put_along_axis(values, indices[-1], np.inf, axis=-1)
    return np.concatenate(indices, axis=-1)


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to unit-norm rows, rescaling them first so that squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _equal_length_slices(embeddings: pa.ListArray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(embeddings.value_lengths().to_numpy()).tolist()
        )
    ]


def _hashes(index: CrossPolytopeLSH, embeddings: pa.ListArray) -> pa.StructArray:
    matrices = [
        _l2_normalize(embeddings[row_slice])
        for row_slice in _equal_length_slices(embeddings)
    ]
    keys, sketches = (
        np.concatenate([*map(hash_fn, matrices)])
        for hash_fn in (index.keys, index.sketches)
    )
    keys_per_vector = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
    )
    return to_struct_array(keys=keys_per_vector, **dict(zip(_SKETCH, sketches.T)))


def _candidate_probes(
    nodes_df: DataFrame, index: CrossPolytopeLSH, min_cosine: float
) -> DataFrame:
    """Return `node`, `key` and `slot` (its index in `keys`) for probes that collide with a similarly sketched vector.

    Most probes hit an empty bucket or only dissimilar vectors, so they are dropped before any embedding is replicated.
    """
    probes_df = nodes_df.select(
        "node", *_SKETCH, posexplode("keys").alias("slot", "key")
    )
    filter_fn = partial(_filter_by_sketch, index.n_probes, sketch_radius(min_cosine))
    return compare_in_tiles(
        probes_df,
        ["node"],
        SKETCHES_PER_BLOCK,
        filter_fn,
        "node long, slot int, key long",
    ).distinct()


def sketch_radius(min_cosine: float) -> int:
    """Return the sketch Hamming distance that at most one in a million pairs at this cosine similarity exceeds."""
    flip_prob = math.acos(min(max(min_cosine, -1), 1)) / math.pi
    n_bits = _SKETCH_BITS
    pmf = [
        math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
        for n in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_MISSES))


def _filter_by_sketch(
    n_probes: int, radius: int, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep probes within Hamming distance `radius` of another in their tile, where either is a primary probe."""
    (_, tile_ends), side = tile_extents(tiles), tiles["side"].to_numpy()
    is_primary = tiles["slot"].to_numpy() % n_probes == 0
    sketches = [tiles[name].to_numpy().view(np.uint64) for name in _SKETCH]
    is_candidate, left = np.zeros(tiles.num_rows, bool), np.arange(tiles.num_rows)
    for offset in count(1):
        if not len(left := left[left + offset < tile_ends[left]]):
            return tiles.select(["node", "slot", "key"]).filter(is_candidate)
        right = left + offset
        is_match = (
            sum(np.bitwise_count(word[left] ^ word[right]) for word in sketches)
            <= radius
        )
        is_match &= (is_primary[left] | is_primary[right]) & (
            side[left] == -side[right]
        )
        is_candidate[left[is_match]] = is_candidate[right[is_match]] = True


def _verify_tiles(
    index: CrossPolytopeLSH, min_cosine: float, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    row_slices = _equal_length_slices(tiles["embedding"])
    return pa.concat_batches(
        [
            _verify_candidates(index, min_cosine, tiles[row_slice])
            for row_slice in row_slices
        ]
    )


def _verify_candidates(
    index: CrossPolytopeLSH, min_cosine: float, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a spanning forest of the links in these tiles, plus link counts on rows where `node` equals `parent`.

    A pair is a candidate when its earlier row probes the later row's primary bucket. It is counted only in the first
    hash table where that happens, so each link is counted once without materializing the full edge list.
    """
    unit_vectors, (_, tile_ends) = _l2_normalize(tiles["embedding"]), tile_extents(
        tiles
    )
    node, side, copies = (tiles[name].to_numpy() for name in ("node", "side", "copies"))
    table_idx, probe_idx = np.divmod(tiles["slot"].to_numpy(), index.n_probes)
    keys = (
        tiles["keys"]
        .flatten()
        .to_numpy()
        .reshape(len(node), index.n_tables, index.n_probes)
    )
    n_links = np.zeros(len(node), np.int64)
    leaves = node[:0]
    roots = node[:0]
    for start in range(0, len(node), _ROWS_PER_MATMUL):
        query_rows = np.arange(start, min(start + _ROWS_PER_MATMUL, len(node)))
        primary_rows = start + np.flatnonzero(
            probe_idx[start : tile_ends[query_rows[-1]]] == 0
        )
        left, right = np.nonzero(
            unit_vectors[query_rows] @ unit_vectors[primary_rows].T >= min_cosine
        )
        left = query_rows[left]
        right = primary_rows[right]
        is_candidate = (
            (left < right) & (right < tile_ends[left]) & (side[left] == -side[right])
        )
        left, right = _filter_first_collisions(
            keys, table_idx, left[is_candidate], right[is_candidate]
        )
        if len(left):
            np.add.at(
                n_links,
                np.concatenate([left, right]),
                copies[np.concatenate([right, left])],
            )
            leaves, roots = contract_to_stars(
                np.concatenate([leaves, node[left]]),
                np.concatenate([roots, node[right]]),
            )
    linked_rows = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "node": np.concatenate([leaves, node[linked_rows]]),
            "parent": np.concatenate([roots, node[linked_rows]]),
            "n_links": np.concatenate([np.zeros_like(leaves), n_links[linked_rows]]),
        }
    )


def _filter_first_collisions(
    keys: np.ndarray, table_idx: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs in which `left` already probes the primary bucket of `right` in an earlier hash table."""
    for earlier_table in range(keys.shape[1]):
        if not (needs_check := table_idx[left] > earlier_table).any():
            break
        is_new = ~(
            needs_check
            & (keys[left, earlier_table] == keys[right, earlier_table, :1]).any(axis=1)
        )
        left, right = left[is_new], right[is_new]
    return left, right
