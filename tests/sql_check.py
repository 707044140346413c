"""Compare a result with DuckDB SQL over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-10,
            atol=1e-11,
            err_msg=name,
        )
    elif not actual.equals(expected):
        row = pc.index(pc.equal(actual, expected), False).as_py()
        raise AssertionError(
            f"{name}, row {row}: {actual[row].as_py()!r} instead of {expected[row].as_py()!r}"
        )
