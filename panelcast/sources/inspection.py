"""Profile and validate raw files before ingestion. Each input row holds one file's full contents in `file_text`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    pmod,
    posexplode,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.cluster import task_count
from panelcast.functions.delimited import (
    first_line,
    parse_header,
    normalize_column_name,
    split_fields,
)
from panelcast.functions.parsing import is_decimal
from panelcast.sources.deliveries import FileLayout, line_problem
from panelcast.sources.lines import lines_of_texts


def parse_headers(files: DataFrame, separator: str) -> DataFrame:
    """Return the `position`, `raw_name` and normalised `column_name` of each header field."""
    header = parse_header(first_line(col("file_text")), separator)
    return files.select(
        "file_id", posexplode(header).alias("index", "raw_name")
    ).select(
        "file_id",
        (col("index") + 1).alias("position"),
        "raw_name",
        normalize_column_name(col("raw_name")).alias("column_name"),
    )


def infer_types(files: DataFrame, separator: str) -> DataFrame:
    """Infer each column's type from the well-formed lines, and include its non-empty and numeric value counts."""
    field = col("field")
    counts = (
        _parse_data_lines(files, separator)
        .select(
            "file_id",
            posexplode(when(col("problem").isNull(), col("fields"))).alias(
                "index", "field"
            ),
        )
        .where(field != "")
        .groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            count("*").alias("n_filled"),
            count_if(is_decimal(field)).alias("n_numeric"),
            bool_or(field.contains(".")).alias("has_point"),
        )
    )
    inferred_type = (
        when(col("n_filled").isNull(), "empty")
        .when(col("n_numeric") < col("n_filled"), "string")
        .when(col("has_point"), "double")
        .otherwise("bigint")
    )
    return (
        parse_headers(files, separator)
        .join(counts, ["file_id", "position"], "left")
        .select(
            "file_id",
            "position",
            "column_name",
            zeroifnull("n_filled").alias("n_filled"),
            zeroifnull("n_numeric").alias("n_numeric"),
            inferred_type.alias("inferred_type"),
        )
    )


def validate_files(files: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Validate each file against the layout for its `kind`. All layouts must parse headers the same way.

    Returns `status`, `missing_columns`, `n_lines`, `n_bad_lines` and `copy_of`.
    """
    header_layout = next(iter(layouts.values()))
    names, kind = col("names"), col("kind")
    missing = coalesce(
        *[when(kind == k, layout.missing(names)) for k, layout in layouts.items()],
        array(),
    )
    status = (
        when(names.isNull(), "no_header")
        .when(~kind.isin(*layouts), "unknown_kind")
        .when(size("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    line_counts = (
        _parse_data_lines(files, header_layout.separator)
        .groupBy("file_id")
        .agg(count("*").alias("n_lines"), count("problem").alias("n_bad_lines"))
    )
    return (
        files.withColumn("names", header_layout.names(first_line(col("file_text"))))
        .withColumn("missing_columns", missing)
        .select("file_id", status.alias("status"), "missing_columns")
        .join(line_counts, "file_id", "left")
        .fillna(0, ["n_lines", "n_bad_lines"])
        .join(find_duplicate_files(files), "file_id", "left")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose contents duplicate a file with a lower ID, with the lowest such ID as `copy_of`.

    Only content hashes are shuffled. They are salted to avoid skew, as a file may have any number of duplicates.
    """
    salt = pmod(xxhash64("file_id"), task_count(files.sparkSession))
    digests = files.select(
        "file_id", unhex(sha2("file_text", 256)).alias("digest"), salt.alias("salt")
    )
    originals = (
        digests.groupBy("digest", "salt")
        .agg(F.min("file_id").alias("copy_of"))
        .withColumn("copy_of", F.min("copy_of").over(Window.partitionBy("digest")))
    )
    return (
        digests.join(originals, ["digest", "salt"])
        .where(col("copy_of") < col("file_id"))
        .select("file_id", "copy_of")
    )


def _parse_data_lines(files: DataFrame, separator: str) -> DataFrame:
    """Parse the non-empty data lines of files with a valid header into `fields`, with any error in `problem`."""
    n_columns = col("header")
    return (
        lines_of_texts(
            files, header=lambda line: array_size(parse_header(line, separator))
        )
        .where(n_columns.isNotNull() & (col("line_no") > 1) & (col("line") != ""))
        .withColumn("fields", split_fields(col("line"), separator))
        .withColumn("problem", line_problem(col("fields"), n_columns))
    )
