"""Profile the sources and summarize the district series. Chart jobs return the underlying data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lpad,
    struct,
    zeroifnull,
)

from panelcast.cluster import materialize
from panelcast.functions.numbers import floor_divide
from panelcast.operators import profiling, series
from panelcast.operators.bootstrap import bootstrap_mean_band
from panelcast.operators.columns import union_with_label
from panelcast.plans import districts
from panelcast.plans.districts import (
    COUNTS,
    DISTRICTS,
    read_features,
    read_panel,
    read_vacancies,
)
from panelcast.sources.storage import (
    resolve_output_dir,
    read_table,
    write_tables_concurrently,
)
from panelcast.spec import TRAIN

ROW_ID_COLUMNS = {"debt_reports": "report_id", "vacancy_counts": "record_id"}
RAW_PERIOD_COLUMNS = {"debt_reports": "date_text", "vacancy_counts": "annee"}
PREVIEW_ROWS = 10
BUCKETS_PER_PERCENTAGE_POINT = 2


def exploration_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report tables and return one row of summary statistics per source."""
    raw_tables = _read_raw_tables(spark, data_dir)
    panel = materialize(
        districts.build_monthly_panel(raw_tables["debt_reports"], ["y", "district"])
    )
    table_builders = {
        "statistics": partial(profiling.describe, raw_tables),
        "overview": partial(_build_overview, raw_tables),
        "columns": partial(_build_column_profiles, raw_tables),
        "monthly_mean": partial(series.compute_mean_band, panel, DISTRICTS),
        "monthly_mean_by_name": partial(
            series.compute_monthly_means, panel, DISTRICTS, "district"
        ),
        "vacancy_vs_target": partial(
            _summarize_by_vacancy_rate, panel, raw_tables["vacancy_counts"]
        ),
        "yearly_totals": partial(_compute_yearly_totals, panel),
        **{
            f"preview_{name}": partial(
                profiling.preview, df, ROW_ID_COLUMNS[name], PREVIEW_ROWS
            )
            for name, df in raw_tables.items()
        },
    }
    return write_tables_concurrently(
        spark, table_builders, f"{resolve_output_dir(spark, out_dir)}/exploration"
    )["overview"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-missing count and missing count of every column in both raw sources."""
    return _build_column_profiles(_read_raw_tables(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every numeric column in both raw sources."""
    return profiling.describe(_read_raw_tables(spark, data_dir))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of every numeric source column in a single pass."""
    raw_tables = _read_raw_tables(spark, data_dir)
    return union_with_label(
        {name: profiling.approximate_quantiles(df) for name, df in raw_tables.items()},
        "table_name",
    )


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and year. Rows without a valid year are grouped under `unknown`."""
    missing_counts = {
        name: profiling.count_missing_by_period(
            df, coalesce(_year_label(_parse_year(name)), lit("unknown"))
        )
        for name, df in _read_raw_tables(spark, data_dir).items()
    }
    return union_with_label(missing_counts, "table_name")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct district and commune counts, per year and overall, as a cheap coverage check."""
    columns_by_alias = {"n_districts": "district_id", "n_communes": "commune_id"}
    year = _year_label(districts.vacancy_year())
    return profiling.approximate_distinct(
        read_vacancies(spark, data_dir), year, columns_by_alias
    )


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, gaps and missing targets of each district's series."""
    return series.compute_coverage(read_panel(spark, data_dir), DISTRICTS)


def monthly_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sale requests per month across districts, with a 95% confidence band from the standard error."""
    return series.compute_mean_band(read_panel(spark, data_dir), DISTRICTS)


def monthly_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sale requests per month, with a 95% bootstrap band that reflects skewness across districts."""
    return bootstrap_mean_band(
        read_panel(spark, data_dir), DISTRICTS.time, DISTRICTS.target
    )


def district_name_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sale requests per month and district name, without normalizing the reported names."""
    return series.compute_monthly_means(
        read_panel(spark, data_dir, ["y", "district"]), DISTRICTS, "district"
    )


def vacancy_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly sale requests per 0.5-point vacancy rate bucket, as an alternative to a scatter plot."""
    return _summarize_by_vacancy_rate(
        read_panel(spark, data_dir), read_vacancies(spark, data_dir)
    )


def history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum observed sale requests per year."""
    return _compute_yearly_totals(read_panel(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's seasonal index: its mean per calendar month relative to its overall mean."""
    return series.compute_seasonal_profile(read_panel(spark, data_dir), DISTRICTS)


def district_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each district's sale requests."""
    return series.fit_linear_trends(read_panel(spark, data_dir), DISTRICTS)


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with unusually high or low sale requests for their district."""
    return series.find_outliers(read_panel(spark, data_dir), DISTRICTS)


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sale requests with each count at lags of 1 to 12 months, per district, to check lag selection."""
    return series.compute_lag_correlations(
        read_panel(spark, data_dir, ["y", *COUNTS]), DISTRICTS, COUNTS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the target and features on the training split."""
    train_df = read_features(spark, data_dir).where(col("split") == TRAIN)
    return series.compute_correlation_matrix(
        train_df, [DISTRICTS.target, *DISTRICTS.features]
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ROW_ID_COLUMNS}


def _parse_year(table_name: str) -> Column:
    return (
        F.year(districts.report_date())
        if table_name == "debt_reports"
        else districts.vacancy_year()
    )


def _year_label(year: Column) -> Column:
    return lpad(year.cast("string"), 4, "0")


def _build_column_profiles(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: profiling.compute_column_profile(df) for name, df in raw_tables.items()},
        "table_name",
    )


def _build_overview(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: _compute_summary_stats(name, df) for name, df in raw_tables.items()},
        "table_name",
    )


def _compute_summary_stats(table_name: str, df: DataFrame) -> DataFrame:
    """Summarize a source table. Distinct counts scan separately, as two in one aggregate would triple its input."""
    n_ids, n_districts = (
        df.select(name).distinct().agg(count(name)).scalar()
        for name in (ROW_ID_COLUMNS[table_name], "district_id")
    )
    # The period strings have low cardinality, so deduplicate them before parsing.
    years = (
        df.select(RAW_PERIOD_COLUMNS[table_name])
        .distinct()
        .select(_parse_year(table_name).alias("year"))
    )
    year_range = years.agg(
        struct(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    ).scalar()
    n_missing = zeroifnull(
        F.sum(sum(profiling.is_missing(field).cast("int") for field in df.schema))
    )
    stats = df.agg(
        count("*").alias("n_rows"), n_missing.alias("n_missing_cells")
    ).select(
        "n_rows",
        # Rows with the same ID are exact duplicates, so counting distinct IDs counts distinct rows.
        n_ids.alias("n_distinct_rows"),
        lit(len(df.columns)).alias("n_columns"),
        n_districts.alias("n_districts"),
        "n_missing_cells",
    )
    return stats.withColumn("span", year_range).select(*stats.columns, "span.*")


def _compute_yearly_totals(panel: DataFrame) -> DataFrame:
    return series.compute_yearly_totals(panel, DISTRICTS).withColumnRenamed(
        "n_entities", "n_districts"
    )


def _summarize_by_vacancy_rate(panel: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Summarize `y` by vacancy rate bucket. Rates are per district and year, so pre-aggregate before the join."""
    yearly_stats = (
        series.drop_null_targets(panel, DISTRICTS)
        .groupBy("district_id", F.year("month_start").alias("year"))
        .agg(
            count("*").alias("n"),
            F.sum(col("y").cast("double")).alias("sum_y"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )
    rates = districts.compute_vacancy_rates(vacancies).where(
        col("vacancy_rate").isNotNull()
    )
    bucket = floor_divide(
        col("vacant").cast("decimal(20)") * (100 * BUCKETS_PER_PERCENTAGE_POINT),
        col("stock"),
    )
    return (
        yearly_stats.join(rates.withColumn("bucket", bucket), ["district_id", "year"])
        .groupBy("bucket")
        .agg(
            (col("bucket") / BUCKETS_PER_PERCENTAGE_POINT).alias("rate_from"),
            F.sum("n").alias("n"),
            count_distinct("district_id").alias("n_districts"),
            (F.sum("sum_y") / F.sum("n")).alias("mean_y"),
            F.min("min_y").alias("min_y"),
            F.max("max_y").alias("max_y"),
        )
    )
