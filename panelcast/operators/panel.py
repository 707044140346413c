"""Build a panel, with one row per entity and month, and align yearly data with it.

`latest_per_key` removes skew: map-side aggregation reduces any number of raw rows to one per entity and month.
After that, series length is bounded by the number of months, so per-entity windows and collected lists are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    last,
    lead,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
    year,
)

from panelcast.cluster import task_count
from panelcast.functions.calendar import (
    month_index,
    month_start,
    months_since,
    year_start,
)
from panelcast.operators.columns import any_null
from panelcast.spec import PanelSpec


def repartition_by_entity(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Repartition by entity so that downstream windows, joins and aggregations by entity need no further shuffle.

    Those steps are expensive relative to their input size, so the partition count is set explicitly rather than
    left to adaptive query execution.
    """
    return df.repartition(task_count(df.sparkSession), spec.entity)


def series_window(spec: PanelSpec) -> WindowSpec:
    """Return a per-entity window ordered by month. Range frames count calendar months; row frames count rows."""
    return Window.partitionBy(spec.entity).orderBy(month_index(col(spec.time)))


def value_at_month_offset(value: Column, spec: PanelSpec, offset: int) -> Column:
    """Return the series value exactly `offset` calendar months later, or null if that month is missing."""
    return F.max(value).over(series_window(spec).rangeBetween(offset, offset))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by non-null key, keeping `columns` from the row with the highest version, including nulls.

    Rows with the same key and version are assumed to be duplicates.
    """
    # Keys are often parsed from strings. Predicate pushdown would repeat the parsing for every row if they were
    # filtered directly, so detect null keys with an aggregate instead.
    has_null_key = bool_or(any_null(keys)).alias("_lacks_key")
    latest = df.groupBy(*keys).agg(
        *[max_by(name, version).alias(name) for name in columns], has_null_key
    )
    return latest.where(~col("_lacks_key")).drop("_lacks_key")


def count_monthly_events(
    events: DataFrame, spec: PanelSpec, event_time: str
) -> DataFrame:
    """Build a panel whose target is the event count per entity and month. Months without events are omitted."""
    return (
        events.where(~any_null([spec.entity, event_time]))
        .groupBy(spec.entity, month_start(to_date(event_time)).alias(spec.time))
        .agg(count("*").alias(spec.target))
    )


def fill_missing_months(
    panel: DataFrame, spec: PanelSpec, fill_value: int | float = 0
) -> DataFrame:
    """Insert the missing months between each series' first and last month, with `fill_value` as their target."""
    target = when(col("_offset") == 0, col(spec.target)).otherwise(fill_value)
    return _expand_gaps(panel, spec).select(
        spec.entity, spec.time, target.alias(spec.target)
    )


def interpolate(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fill missing months and null targets by linear interpolation between the nearest observed months.

    Returns `<target>_filled` and `is_interpolated`. Does not extrapolate.
    """
    observed = panel.where(col(spec.target).isNotNull()).withColumn(
        spec.target, col(spec.target).cast("double")
    )
    y, offset = col(spec.target), col("_offset")
    interpolated = y + (col("_next_target") - y) * offset / col("_distance")
    return _expand_gaps(observed, spec).select(
        spec.entity,
        spec.time,
        when(offset == 0, y).otherwise(interpolated).alias(f"{spec.target}_filled"),
        (offset > 0).alias("is_interpolated"),
    )


def join_yearly_covariates(
    panel: DataFrame, yearly: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Left-join covariates to each month by entity and year. `yearly` must have one row per entity and `year`.

    Each entity's years are collected into a map, so the entity is the only join key and downstream windows
    reuse the join's shuffle.
    """
    by_year = map_from_entries(collect_list(struct("year", struct(*spec.covariates))))
    covariate_maps = (
        repartition_by_entity(yearly, spec)
        .groupBy(spec.entity)
        .agg(by_year.alias("_by_year"))
    )
    year_covariates = try_element_at("_by_year", year(spec.time))
    joined = repartition_by_entity(panel, spec).join(
        covariate_maps, spec.entity, "left"
    )
    return joined.withColumns(
        {name: year_covariates[name] for name in spec.covariates}
    ).drop("_by_year")


def join_yearly_covariates_as_of(
    panel: DataFrame, yearly: DataFrame, spec: PanelSpec, year_column: str
) -> DataFrame:
    """As-of join each month to the latest complete covariates in or before its year, with their year as `year_column`.

    Yearly and monthly rows are unioned and forward-filled per entity to avoid a range join.
    """
    complete_years = yearly.dropna(subset=list(spec.covariates)).select(
        spec.entity,
        year_start(col("year")).alias(spec.time),
        struct(col("year").alias(year_column), *spec.covariates).alias("_known"),
    )
    is_panel_row = col("_known").isNull()
    window = Window.partitionBy(spec.entity).orderBy(spec.time, is_panel_row)
    return (
        panel.unionByName(complete_years, allowMissingColumns=True)
        .withColumn("_latest", last("_known", ignorenulls=True).over(window))
        .where(is_panel_row)
        .select(*panel.columns, "_latest.*")
    )


def _expand_gaps(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Explode each row into its own month (`_offset` 0) and every missing month before the next row."""
    window = Window.partitionBy(spec.entity).orderBy(spec.time)
    months_to_next = coalesce(
        months_since(lead(spec.time).over(window), col(spec.time)), lit(1)
    )
    return (
        repartition_by_entity(panel, spec)
        .withColumns(
            {
                "_distance": months_to_next,
                "_next_target": lead(spec.target).over(window),
            }
        )
        .withColumn("_offset", explode(sequence(lit(0), col("_distance") - 1)))
        .withColumn(spec.time, add_months(spec.time, col("_offset")))
    )
