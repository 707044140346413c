"""Read and write tables as directories of CSV files, for downstream stages and spreadsheet users."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from panelcast.functions.delimited import BYTE_ORDER_MARK
from panelcast.sources import storage

SCHEMA_FILE = "_schema.json"

# Marks a table written by multiple jobs. Such a table is incomplete until its `SCHEMA_FILE` exists.
_MULTIPART_MARKER = "_in_parts"

# Values may contain line breaks, so the files are not splittable. Cap each at a size that suits a single task.
ROWS_PER_FILE = 500_000

# Compress tables above roughly 1 GB of text. Spark and most other readers decompress gzip transparently.
MAX_UNCOMPRESSED_ROWS = 5_000_000
_GZIP_OPTIONS = {"compression": "gzip"}

# RFC 4180 quoting, with strings and timestamps preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would drop any NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MANAGED_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    byte_order_mark: bool = False,
    partition_by: Sequence[str] = (),
    n_rows: int = 0,
) -> None:
    """Write a CSV table, overwriting any previous version, and save its schema in a sidecar file.

    Args:
        byte_order_mark: Start each file with a BOM so that spreadsheets recognise UTF-8.
        partition_by: Partition columns. Only the partitions present in `df` are overwritten.
        n_rows: Estimated row count, if known. Above `MAX_UNCOMPRESSED_ROWS`, files are written as `.csv.gz`.
    """
    storage.claim_output_path(df.sparkSession, path)
    _build_writer(df, byte_order_mark, partition_by, n_rows).csv(path, mode="overwrite")
    storage.write_json(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())


def write_csv_in_parts(
    parts: Iterable[DataFrame], path: str, *, byte_order_mark: bool, n_rows: int
) -> None:
    """Like `write_csv`, but write the table from one or more sequentially computed parts."""
    first_part = next(parts := iter(parts))
    storage.claim_output_path(spark := first_part.sparkSession, path)
    _build_writer(first_part, byte_order_mark, (), n_rows).csv(path, mode="overwrite")
    for index, part in enumerate(parts):
        if not index:
            storage.create_marker(spark, f"{path}/{_MULTIPART_MARKER}")
        _build_writer(part, byte_order_mark, (), n_rows).csv(path, mode="append")
    storage.write_json(spark, f"{path}/{SCHEMA_FILE}", first_part.schema.jsonValue())


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a single CSV file. Intended for summaries that do not grow with the data, such as per-model metrics."""
    write_csv(df.repartition(1), path)


def read_csv(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read CSV files that share the same header. Empty strings are read as null.

    Tables written by `write_csv` use their stored schema. Otherwise the schema is inferred, which takes an extra pass.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    if not storage.exists(spark, f"{path}/{SCHEMA_FILE}"):
        if storage.exists(spark, f"{path}/{_MULTIPART_MARKER}"):
            raise FileNotFoundError(f"the table at {path} is incomplete")
        return spark.read.options(**_CSV_OPTIONS).csv(
            path, sep=separator, multiLine=True, inferSchema=True
        )
    schema = StructType.fromJson(storage.read_json(spark, f"{path}/{SCHEMA_FILE}"))
    return spark.read.options(**_MANAGED_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def _build_writer(
    df: DataFrame, byte_order_mark: bool, partition_by: Sequence[str], n_rows: int
) -> DataFrameWriter:
    first_column = next(name for name in df.columns if name not in partition_by)
    output_df = (
        df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        if byte_order_mark
        else df
    )
    return (
        output_df.write.options(
            **_MANAGED_CSV_OPTIONS,
            maxRecordsPerFile=ROWS_PER_FILE,
            partitionOverwriteMode="dynamic",
        )
        .options(**(_GZIP_OPTIONS if n_rows > MAX_UNCOMPRESSED_ROWS else {}))
        .partitionBy(*partition_by)
    )
