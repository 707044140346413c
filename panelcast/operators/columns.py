"""Column validation and lookup helpers that use only the schema and do not read data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null. Unlike `dropna`, it supports pushdown."""
    return reduce(or_, [quoted_col(name).isNull() for name in columns])


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a `ValueError` listing all missing columns, if there are any."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(
            f"{table_name} lacks the columns {missing}; it has {available}"
        )


def select_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Validate that the columns exist and select them in the given order."""
    columns = list(columns)
    require_columns(df, columns, table_name)
    return df.select(*map(quoted_col, columns))


def suffix_overlapping_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Iterable[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the non-key columns that appear on both sides of a join."""
    overlapping_cols = (set(left_df.columns) & set(right_df.columns)) - set(join_keys)
    return (
        left_df.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        ),
        right_df.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        ),
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name in a leading `label_col` column."""
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()],
    )
