"""Forecast aggregations for planning reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank, lit, row_number, when

from panelcast.cluster import materialize
from panelcast.functions.calendar import quarter_label
from panelcast.functions.numbers import percent, percent_change
from panelcast.operators.distribution import describe_values
from panelcast.operators.ordering import RangePartitionedTable

PERIODS = {"year": F.year, "quarter": quarter_label}


@dataclass(frozen=True)
class ForecastSummarizer:
    """Computes per-run summaries of forecasts with one finite `prediction` per run, entity and month.

    A run contains every entity, so its rows are never assumed to fit in a single task.
    """

    rows: DataFrame
    run: str
    entity: str
    date: str

    def totals(self, period: str) -> DataFrame:
        """Sum predictions per entity and `year` or `quarter`. Partial periods are not extrapolated."""
        if period not in PERIODS:
            raise ValueError(f"period must be one of {list(PERIODS)}, got {period!r}")
        return self.rows.groupBy(
            self.run, self.entity, PERIODS[period](col(self.date)).alias(period)
        ).agg(F.sum("prediction").alias("total"), count("*").alias("n_months"))

    def year_totals(self) -> DataFrame:
        """Return yearly totals across all entities, with the year-over-year percent change."""
        yearly_totals = (
            self.totals("year")
            .groupBy(self.run, "year")
            .agg(F.sum("total").alias("total"), count("*").alias("n_entities"))
        )
        previous_total = F.max("total").over(
            Window.partitionBy(self.run).orderBy("year").rangeBetween(-1, -1)
        )
        return yearly_totals.withColumn(
            "yoy_pct", percent_change(col("total"), previous_total)
        )

    def year_matrix(
        self, years: Mapping[str, Column | int], *extra_keys: str
    ) -> DataFrame:
        """Pivot totals to one row per entity and one named column per year. Years without forecasts are null."""
        year = F.year(self.date)
        return self.rows.groupBy(self.run, self.entity, *extra_keys).agg(
            *[
                F.sum(when(year == pivot_year, col("prediction"))).alias(name)
                for name, pivot_year in years.items()
            ]
        )

    def entity_means(self) -> DataFrame:
        return self.rows.groupBy(self.run, self.entity).agg(
            avg("prediction").alias("mean_prediction")
        )

    def ranking(self) -> DataFrame:
        """Rank entities by descending mean, then ascending key, with each one's share of the sum of means."""
        mean = col("mean_prediction")
        # Materialize first: recomputing a mean could round differently and move it across a partition boundary.
        table = RangePartitionedTable.cut(
            materialize(self.entity_means()), [self.run], [mean.desc(), self.entity]
        )
        return table.with_running_totals({"_rows": lit(1), "_means": mean}).rows.select(
            self.run,
            self.entity,
            mean,
            (col("_rows_before") + 1).alias("position"),
            percent(mean, col("_means_total")).alias("share_pct"),
        )

    def statistics(self) -> DataFrame:
        """Compute the mean, exact median, range and coefficient of variation across all entities and months."""
        stats = describe_values(
            self.rows, [self.run], col("prediction"), {"median": 0.5}
        )
        cv_pct = percent(col("std"), col("mean"))
        return stats.select(
            self.run, "n", "mean", "median", "min", "max", cv_pct.alias("cv_pct")
        )

    def sample(self, n_entities: int = 5) -> DataFrame:
        """Return the monthly series of the entities with the smallest keys, numbered by `point_no`.

        Spark pushes the rank limit down to each partition before shuffling by run.
        """
        rank_window = Window.partitionBy(self.run).orderBy(self.entity)
        date_window = Window.partitionBy(self.run, self.entity).orderBy(self.date)
        return (
            self.rows.withColumn("_rank", dense_rank().over(rank_window))
            .where(col("_rank") <= n_entities)
            .select(
                self.run,
                self.entity,
                self.date,
                row_number().over(date_window).alias("point_no"),
                "prediction",
            )
        )
