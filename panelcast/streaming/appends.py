"""Streaming jobs that append cleaned rows to a table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, month, when, year
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.cluster import local_frame, materialize
from panelcast.functions.calendar import split_label
from panelcast.operators.joins import lookup_join
from panelcast.plans.districts import DISTRICTS, SALE_REQUESTS, report_date
from panelcast.plans.layouts import MONTHLY
from panelcast.sources.deliveries import (
    OUTCOME,
    accepted_rows,
    parse_lines,
    rejected_rows,
    with_outcome,
)
from panelcast.sources.lines import lines_of_texts
from panelcast.sources.storage import exists, overwrite_table
from panelcast.streaming.inbox import FILE_SCHEMA


class MonthlyExportIngestion:
    """Parse monthly exports into dated rows. Malformed files and lines go to the `rejected` partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def follow(self, files_df: DataFrame) -> DataStreamWriter:
        return (
            self._clean(files_df)
            .writeStream.format("parquet")
            .partitionBy(OUTCOME)
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return accepted_rows(self._stored())

    def rejected(self) -> DataFrame:
        return rejected_rows(self._stored())

    def _stored(self) -> DataFrame:
        # There is no file to infer the schema from until the first non-empty batch is written.
        schema = self._clean(local_frame(self._spark, [], FILE_SCHEMA)).schema
        return self._spark.read.schema(schema).parquet(self._path)

    @staticmethod
    def _clean(files_df: DataFrame) -> DataFrame:
        parsed_df = parse_lines(
            lines_of_texts(files_df.where(col("kind") == "monthly"), MONTHLY.header),
            MONTHLY,
        )
        date = col("date")
        dated_df = (
            parsed_df.withColumn("date_text", report_date())
            .withColumnRenamed("date_text", "date")
            .withColumns({"year": year(date), "month": month(date)})
            .withColumn("reason", coalesce("reason", when(date.isNull(), "bad_date")))
        )
        return with_outcome(dated_df)


class ReportVacancyEnrichment:
    """Deduplicate reports with a valid date and add the split label and the vacancy rate by district and year."""

    _SCHEMA = "report_id bigint, district_id bigint, date date, y bigint, vacancy_rate double, split string"

    def __init__(self, spark: SparkSession, path: str, rates_df: DataFrame) -> None:
        """`rates_df` has one row per district and year. Every batch reads it, so it should be materialized."""
        self._spark = spark
        self._path = path
        self._rates = rates_df

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Duplicates can arrive arbitrarily late, so the stored IDs serve as state."""
        dated_df = reports_df.select(
            "report_id",
            "district_id",
            report_date().alias("date"),
            col(SALE_REQUESTS).alias("y"),
        )
        return dated_df.where(col("date").isNotNull()).writeStream.foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return self._stored().drop("batch")

    def unseen(self, reports_df: DataFrame, batch_id: int) -> DataFrame:
        """Return reports not written by an earlier batch. Duplicates are dropped map-side, before the shuffle."""
        distinct_df = materialize(reports_df.distinct())
        if not exists(self._spark, self._path):
            return distinct_df
        # IDs mostly increase over time, so a range filter lets the scan skip most of the stored files.
        in_id_range = col("report_id").between(
            *distinct_df.agg(F.min("report_id"), F.max("report_id")).first()
        )
        return distinct_df.join(
            self._stored().where(in_id_range & (col("batch") < batch_id)),
            "report_id",
            "left_anti",
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(f"{self._SCHEMA}, batch bigint").parquet(
            self._path
        )

    def _store(self, reports_df: DataFrame, batch_id: int) -> None:
        """Enrich and write new reports. Each batch overwrites its own partition, so retries are idempotent."""
        new_reports_df = self.unseen(reports_df, batch_id)
        labeled_df = new_reports_df.withColumns(
            {"year": year("date"), "split": split_label(col("date"), DISTRICTS)}
        )
        enriched_df = lookup_join(
            labeled_df, self._rates, ["district_id", "year"], "left"
        )
        overwrite_table(
            enriched_df.select(StructType.fromDDL(self._SCHEMA).names),
            f"{self._path}/batch={batch_id}",
        )
