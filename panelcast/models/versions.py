"""Track a model's numbered versions and which one is active."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelcast.sources import storage


@dataclass(frozen=True)
class VersionedDirectory:
    """An append-only directory of model versions, so that an interrupted writer cannot affect readers.

    Each fit is written to a new directory under `versions` and is committed once its metadata file exists. Each
    activation appends a record under `in_use`, and the latest record takes effect. Assumes a single writer per model.
    """

    spark: SparkSession
    path: str

    def begin(self) -> int:
        """Reserve the next version number. Numbers reserved by interrupted writes are never reused."""
        storage.require_shared_storage(self.spark, self.path)
        version = 1 + max(self._numbers("versions"), default=0)
        storage.create_marker(self.spark, f"{self.folder(version)}/_begun")
        return version

    def finish(self, version: int, metadata: dict) -> None:
        storage.write_json_atomically(
            self.spark, self._description_path(version), metadata
        )

    def folder(self, version: int) -> str:
        return f"{self.path}/versions/{version:06d}"

    def finished(self) -> list[int]:
        return [
            n
            for n in self._numbers("versions")
            if storage.exists(self.spark, self._description_path(n))
        ]

    def description(self, version: int) -> dict:
        """Return a version's metadata. Raises `FileNotFoundError` if the version is missing or uncommitted."""
        if not storage.exists(self.spark, self._description_path(version)):
            raise FileNotFoundError(f"no complete version {version} in {self.path}")
        return storage.read_json(self.spark, self._description_path(version))

    def use(self, version: int, **audit_info) -> None:
        """Activate a committed version, newer or older, and record any reasons passed as `audit_info`."""
        self.description(version)
        activation_id = 1 + max(self._numbers("in_use"), default=0)
        storage.write_json_atomically(
            self.spark,
            self._switch_path(activation_id),
            {"version": version, **audit_info},
        )

    def in_use(self) -> int | None:
        activation_ids = self._numbers("in_use")
        return (
            storage.read_json(self.spark, self._switch_path(activation_ids[-1]))[
                "version"
            ]
            if activation_ids
            else None
        )

    def history(self) -> list[dict]:
        """Return all activation records with their audit info, oldest first."""
        return [
            storage.read_json(self.spark, self._switch_path(activation_id))
            for activation_id in self._numbers("in_use")
        ]

    def _numbers(self, subdir: str) -> list[int]:
        stems = (
            name.removesuffix(".json")
            for name in storage.list_names(self.spark, f"{self.path}/{subdir}")
        )
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def _description_path(self, version: int) -> str:
        return f"{self.folder(version)}/_model.json"

    def _switch_path(self, activation_id: int) -> str:
        return f"{self.path}/in_use/{activation_id:06d}.json"
