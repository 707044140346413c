"""Test cross-polytope LSH deduplication against exact pairwise cosine similarity."""

import numpy as np
import pytest
from panelcast.llm.embedding_dedup import CrossPolytopeLSH, hadamard_transform
from tests.helpers import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


def test_fast_transform_matches_hadamard_matrix():
    rows, columns = np.indices((16, 16))
    np.testing.assert_array_equal(
        hadamard_transform(np.eye(16)), (-1.0) ** np.bitwise_count(rows & columns)
    )


@pytest.mark.parametrize("dimension, recall", [(5, 0.99), (64, 0.99), (384, 0.95)])
def test_recall_at_similarity_threshold(dimension, recall):
    rng = np.random.default_rng(dimension)
    vectors = unit(rng.normal(size=(1000, dimension)))
    query_keys, neighbor_keys = (
        CrossPolytopeLSH().keys(batch)
        for batch in (vectors, make_vectors_at_cosine(rng, vectors, 0.95))
    )
    assert (query_keys == neighbor_keys[:, :, :1]).any(axis=(1, 2)).mean() >= recall
