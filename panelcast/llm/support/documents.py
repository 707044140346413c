"""Document keys and helpers for joining annotations back to their source documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from panelcast.cluster import fits_broadcast, materialize, short_lived_shuffles
from panelcast.llm.support.sieve import BitmapFilter

DOCUMENT_KEY_COLUMNS = ("doc_id", "version")
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
MAX_DOC_ID = 2**63 - 1


def document_key() -> dict[str, Column]:
    """Return the key expressions: the document id (nulls sort last) and a hash to distinguish texts sharing an id."""
    return {
        "doc_id": coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)),
        "version": xxhash64("text"),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns and `text`."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()), "text"
    )


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all input columns, so result columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = _unused_column_name(df)
    df = df.select("*", struct_col.alias(temp_name))
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def annotate_rows(
    df: DataFrame,
    annotations: DataFrame,
    join_keys: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
    sparse: bool = False,
) -> DataFrame:
    """Left join `annotations` to `df` and add the struct fields that `build_fields` derives from each annotation.

    The annotation is null for unmatched rows. `annotations` must have at most one row per key, and `join_keys` maps
    its key columns to expressions on `df`.

    Annotations are broadcast if their measured size allows, which avoids shuffling `df`. Otherwise adaptive query
    execution handles skewed keys. Set `sparse` if most rows have no annotation: those rows then bypass the shuffle,
    at the cost of a second scan of `df`.
    """
    temp_name = _unused_column_name(df)
    annotation = col(temp_name)
    with short_lived_shuffles(df.sparkSession):
        materialized = materialize(annotations.select("*"))
    records = materialized.select(struct("*").alias(temp_name))
    join_conditions = [
        value == annotation[column] for column, value in join_keys.items()
    ]
    if fits_broadcast(materialized):
        joined = df.join(broadcast(records), join_conditions, "left")
    elif sparse:
        candidates, unmatched = BitmapFilter(materialized.select(*join_keys)).split(
            df, list(join_keys.values())
        )
        joined = candidates.join(records, join_conditions, "left").union(
            unmatched.withColumn(temp_name, lit(None))
        )
    else:
        joined = df.join(records, join_conditions, "left")
    return expand_struct(joined, build_fields(annotation)).drop(temp_name)


def null_to_empty_array(values: Column) -> Column:
    return coalesce(values, array())


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` spans within each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening", when(prev_max_end >= col("start"), None).otherwise(col("start"))
        )
        .select(*keys, F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_record_{suffix}") not in existing_names
    )
