"""A model-ready feature table and the metadata needed to reproduce its features."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.columns import require_columns
from panelcast.operators.features import (
    build_features,
    get_origin_year,
    is_labelled,
    assign_splits,
)
from panelcast.sources import storage
from panelcast.spec import PanelSpec

METADATA_FILE = "_features.json"


@dataclass(frozen=True)
class FeatureTable:
    """One row per entity and month, with the spec's features, its target and `split`."""

    rows: DataFrame
    spec: PanelSpec
    origin_year: int | None

    def __post_init__(self) -> None:
        spec = self.spec
        features = dict.fromkeys([*spec.covariate_columns, *spec.column_features])
        require_columns(
            self.rows,
            [spec.entity, spec.time, spec.target, *features, "split"],
            "the feature table",
        )

    @classmethod
    def from_panel(
        cls, panel_df: DataFrame, spec: PanelSpec, origin_year: int | None = None
    ) -> FeatureTable:
        """Build features from a panel. The trend starts at `origin_year`, which defaults to the panel's first year."""
        if origin_year is None:
            origin_year = get_origin_year(panel_df, spec.time).first()[0]
        return cls(
            assign_splits(build_features(panel_df, spec, origin_year), spec),
            spec,
            origin_year,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        if not storage.exists(spark, f"{path}/{METADATA_FILE}"):
            raise FileNotFoundError(f"no complete feature table at {path}")
        metadata = storage.read_json(spark, f"{path}/{METADATA_FILE}")
        return cls(
            spark.read.parquet(path),
            PanelSpec.from_dict(metadata["spec"]),
            metadata["origin_year"],
        )

    def save(self, path: str) -> FeatureTable:
        """Write the table and return the saved copy. The metadata file is written last as a completion marker."""
        saved_df = storage.overwrite_table(self.rows, path)
        metadata = {
            "features": self.spec.features,
            "origin_year": self.origin_year,
            "spec": asdict(self.spec),
        }
        storage.write_json(self.rows.sparkSession, f"{path}/{METADATA_FILE}", metadata)
        return self.with_rows(saved_df)

    def with_rows(self, df: DataFrame) -> FeatureTable:
        return replace(self, rows=df)

    def labelled(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits that have a target."""
        return self.rows.where(is_labelled(self.spec, *splits))
