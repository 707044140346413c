"""PCA whitening: projects embeddings onto their leading principal components, each scaled to unit variance.

The covariance matrix is never built. The centred vectors are materialized once, and the Jacobi-Davidson solver uses
Spark to multiply the covariance by a few directions at a time, summing the partial products from each partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    forall,
    greatest,
    least,
    mode,
    posexplode,
    size,
    var_pop,
    when,
)

from panelcast.cluster import materialize, sum_partials, task_count
from panelcast.llm.jacobi_davidson import JacobiDavidson
from panelcast.llm.support.arrays import lengths_to_bounds
from panelcast.llm.support.text import chunked_udf, map_text_batches

# Entries outside the float32 range are treated as infinite, so sums of squares cannot overflow float64.
_MAX_ABS_ENTRY = float(np.finfo(np.float32).max)

# Variances below this fraction of the largest are too close to rounding noise to be scaled up.
_MIN_VARIANCE_RATIO = 1e-10

# Below this many entries, task startup takes longer than the multiplication itself.
ENTRIES_PER_TASK = 1 << 16


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the `mean` of `n_vectors` vectors and their principal `components` as unit columns.

    `variances` holds the components' eigenvalues in descending order, and `total_variance` is the covariance's trace.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int = 8,
        solver: JacobiDavidson = JacobiDavidson(),
    ) -> WhiteningModel:
        """Fit the model on the `embedding` column, including duplicates, using the population covariance.

        Vectors are excluded if they are null or empty, contain a null or non-finite entry, or differ from the most
        common length (ties go to the shortest). The model has fewer than `n_components` components if the covariance
        has lower rank, and none for an empty table. Each component's largest-magnitude entry is positive. For repeated
        eigenvalues, any orthonormal basis may be returned.
        """
        if n_components < 1:
            raise ValueError("n_components must be positive")
        embedding = col("embedding").cast("array<double>")
        valid_vectors = vectors.where(_is_valid_embedding(embedding)).select(
            embedding.alias("embedding")
        )
        dimension = valid_vectors.agg(
            mode(size("embedding"), deterministic=True)
        ).first()[0]
        if dimension is None:
            return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
        samples = valid_vectors.where(size("embedding") == dimension)
        n_vectors, mean, total_variance = _compute_moments(samples)

        n_tasks = min(
            math.ceil(n_vectors * dimension / ENTRIES_PER_TASK),
            task_count(vectors.sparkSession),
        )
        centred = materialize(
            map_text_batches(
                samples.coalesce(n_tasks),
                partial(_centre_batches, mean),
                "block binary",
            )
        )
        covariance_operator = partial(_covariance_product, centred, n_vectors, n_tasks)
        variances, components = solver.largest(
            covariance_operator, dimension, n_components
        )
        components *= np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=0)[None], axis=0
            )
        )
        has_variance = variances > _MIN_VARIANCE_RATIO * variances[0]
        return cls(
            n_vectors,
            mean,
            components[:, has_variance],
            variances[has_variance],
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def applies_to(self, embedding: Column) -> Column:
        """Return whether an embedding is valid and matches the model's dimension."""
        return _is_valid_embedding(embedding.cast("array<double>")) & (
            size(embedding) == len(self.mean)
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add `whitened`: the centred vector projected onto each component and divided by its standard deviation.

        The result is null for vectors that `fit` would have excluded. No shuffle is required.
        """
        embedding = col("embedding").cast("array<double>")
        project = chunked_udf(
            partial(_project, self.mean, self.components / np.sqrt(self.variances)),
            "array<double>",
        )
        return vectors.withColumn(
            "whitened", project(when(self.applies_to(embedding), embedding))
        )


def identity_error(vectors: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty.

    On the training vectors this measures rounding error; on other vectors it measures drift from the training data.
    """
    exploded = vectors.select("whitened", posexplode("whitened").alias("row", "ours"))
    up_to_diagonal = F.slice("whitened", 1, col("row") + 1)
    pairs = exploded.select(
        "row", "ours", posexplode(up_to_diagonal).alias("column", "theirs")
    )
    identity = (col("row") == col("column")).cast("int")
    errors = pairs.groupBy("row", "column").agg(
        F.abs(covar_pop("ours", "theirs") - identity).alias("error")
    )
    return errors.agg(F.max("error")).first()[0] or 0.0


def _is_valid_embedding(embedding: Column) -> Column:
    return (size(embedding) > 0) & forall(
        embedding, lambda x: F.abs(x) <= _MAX_ABS_ENTRY
    )


def _compute_moments(vectors: DataFrame) -> tuple[int, np.ndarray, float]:
    """Return the vector count, mean and total variance. The mean is clamped so it is exact for constant dimensions."""
    mean = least(greatest(avg("entry"), F.min("entry")), F.max("entry"))
    entries = vectors.select(posexplode("embedding").alias("axis", "entry"))
    per_axis = entries.groupBy("axis").agg(
        count("*").alias("n"), mean.alias("mean"), var_pop("entry").alias("var")
    )
    stats = sorted(per_axis.collect())
    return (
        stats[0].n,
        np.array([row["mean"] for row in stats]),
        math.fsum(row["var"] for row in stats),
    )


def _centre_batches(
    mean: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centred = batch["embedding"].flatten().to_numpy().reshape(-1, len(mean)) - mean
        yield pa.record_batch({"block": [centred.tobytes()]})


def _covariance_product(
    centred: DataFrame, n_vectors: int, n_tasks: int, directions: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for block in (block for batch in batches for block in batch["block"]):
            rows = np.frombuffer(block.as_buffer()).reshape(-1, len(directions))
            total += rows.T @ (rows @ directions)
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    totals = sum_partials(
        centred.mapInArrow(multiply_partition, "cell long, total double"),
        "cell",
        n_tasks,
    )
    return totals["total"].to_numpy().reshape(directions.shape) / n_vectors


def _project(
    mean: np.ndarray, scaled_components: np.ndarray, embeddings: pa.ListArray
) -> pa.ListArray:
    is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
    whitened = (
        embeddings.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
    ) @ scaled_components
    bounds = lengths_to_bounds(is_valid * whitened.shape[1])
    return pa.ListArray.from_arrays(bounds, whitened.ravel(), mask=embeddings.is_null())
