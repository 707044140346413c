"""Read monthly debt reports and yearly housing counts, and build the district panel from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, when

from panelcast.functions.calendar import month_start, year_start
from panelcast.functions.numbers import nan_to_null, percent
from panelcast.functions.parsing import parse_iso_date, parse_year
from panelcast.operators.columns import any_null, select_columns, require_columns
from panelcast.operators.features import build_features, get_origin_year, assign_splits
from panelcast.operators.panel import join_yearly_covariates, latest_per_key
from panelcast.sources.storage import read_table
from panelcast.spec import PanelSpec

DISTRICTS = PanelSpec(entity="district_id", covariates=("vacancy_rate",))

SALE_REQUESTS = "requisitions_de_vente"
COUNTS = (
    "requisitions_de_poursuite",
    "requisitions_de_continuer_la_poursuite",
    SALE_REQUESTS,
    "actes_de_defaut_de_biens",
)
STOCK = "parc_de_logements"
VACANT = "nombre_de_logements_vacants"
STATED_RATE = "taux_de_logements_vacants"

DISTRICT_COLUMNS = ("district_id", "district", "bezirk")
REPORT_COLUMNS = ("date_text", *DISTRICT_COLUMNS, *COUNTS)
VACANCY_COLUMNS = (
    "annee",
    *DISTRICT_COLUMNS,
    "commune_id_hist",
    "commune_id",
    "commune",
    STOCK,
    VACANT,
    STATED_RATE,
)

# The `received_at` years in which the second and third historical loads start.
LOAD_BOUNDARY_YEARS = (2016, 2021)


@dataclass(frozen=True)
class SourceTables:
    """Raw reports and housing counts. The latest version of a row has the highest `report_id` or `record_id`."""

    reports: DataFrame
    vacancies: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> SourceTables:
        return cls(read_reports(spark, data_dir), read_vacancies(spark, data_dir))

    def panel(self) -> DataFrame:
        """Return one row per district and month, with the target `y` and the yearly `vacancy_rate`."""
        return join_yearly_covariates(
            build_monthly_panel(self.reports),
            compute_vacancy_rates(self.vacancies),
            DISTRICTS,
        )

    def origin_year(self) -> DataFrame:
        """Return the panel's first year as a single row, scanning two columns instead of building the panel."""
        return get_origin_year(prepare_district_reports(self.reports), DISTRICTS.time)

    def features(self) -> DataFrame:
        """Build the feature table lazily, for jobs that read it once and do not need to persist it."""
        return assign_splits(
            build_features(self.panel(), DISTRICTS, self.origin_year().scalar()),
            DISTRICTS,
        )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "debt_reports")


def read_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vacancy_counts")


def read_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("y",)
) -> DataFrame:
    return build_monthly_panel(read_reports(spark, data_dir), columns)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables.from_tables(spark, data_dir).features()


def report_date() -> Column:
    """Parse a raw report's date, returning null unless it strictly matches yyyy-MM-dd."""
    return parse_iso_date(col("date_text"))


def vacancy_year() -> Column:
    """Parse a raw housing count's year, returning null if it is invalid."""
    return parse_year(col("annee"))


def clean_reports(reports: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the report columns and drop rows without a valid date. Duplicates and corrections are kept."""
    date = col("date")
    return (
        select_columns(reports, [*extra_columns, *REPORT_COLUMNS], "the monthly source")
        .select(*extra_columns, report_date().alias("date"), *DISTRICT_COLUMNS, *COUNTS)
        .where(date.isNotNull())
        .withColumns({"year": F.year(date), "month": month(date)})
    )


def clean_vacancies(
    vacancies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the vacancy columns and drop rows missing a district ID or year. Unparseable years become null."""
    return (
        select_columns(
            vacancies, [*extra_columns, *VACANCY_COLUMNS], "the yearly source"
        )
        .where(col("district_id").isNotNull() & (col("annee") != ""))
        .withColumn(STATED_RATE, nan_to_null(col(STATED_RATE)))
        .withColumns({"date": year_start(vacancy_year()), "year": vacancy_year()})
    )


def prepare_district_reports(reports: DataFrame) -> DataFrame:
    """Drop reports without a district ID, and add the target `y` and `month_start` (null for invalid dates)."""
    require_columns(
        reports,
        ["report_id", "date_text", "district_id", SALE_REQUESTS],
        "the monthly source",
    )
    district_reports = reports.where(col("district_id").isNotNull())
    return district_reports.withColumns(
        {"month_start": month_start(report_date()), "y": col(SALE_REQUESTS)}
    )


def get_dated_reports(reports: DataFrame) -> DataFrame:
    return prepare_district_reports(reports).where(col("month_start").isNotNull())


def build_monthly_panel(
    reports: DataFrame, columns: Sequence[str] = ("y",)
) -> DataFrame:
    """Return `columns` from the latest report per district and month. A correction replaces the entire row."""
    return latest_per_key(
        prepare_district_reports(reports),
        ["district_id", "month_start"],
        "report_id",
        columns,
    )


def get_latest_commune_counts(vacancies: DataFrame) -> DataFrame:
    """Return the latest housing count per district, commune and year."""
    keys = ["district_id", "commune_id"]
    columns = ["record_id", STOCK, VACANT]
    require_columns(vacancies, ["annee", *keys, *columns], "the yearly source")
    commune_counts = vacancies.where(~any_null(keys)).withColumn("year", vacancy_year())
    return latest_per_key(commune_counts, [*keys, "year"], "record_id", columns)


def aggregate_commune_counts(commune_counts: DataFrame) -> DataFrame:
    """Compute the vacancy rate per district and year from communes that report both stock and vacancies.

    The rate is a ratio of sums, so communes are weighted by housing stock.
    """
    is_complete = col(STOCK).isNotNull() & col(VACANT).isNotNull()
    totals = commune_counts.groupBy("district_id", "year").agg(
        count("*").alias("n_communes"),
        F.sum(when(is_complete, col(STOCK))).alias("stock"),
        F.sum(when(is_complete, col(VACANT))).alias("vacant"),
    )
    return totals.withColumn("vacancy_rate", percent(col("vacant"), col("stock")))


def compute_vacancy_rates(vacancies: DataFrame) -> DataFrame:
    return aggregate_commune_counts(get_latest_commune_counts(vacancies))


def received_before(year: int) -> Column:
    return col("received_at") < lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def split_into_loads(
    df: DataFrame, boundary_years: Sequence[int] = LOAD_BOUNDARY_YEARS
) -> list[DataFrame]:
    """Split a table into consecutive loads by `received_at`, starting a new load at each of `boundary_years`."""
    loads = []
    for year in boundary_years:
        loads.append(df.where(received_before(year)))
        df = df.where(~received_before(year))
    return [*loads, df]
