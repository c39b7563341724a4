"""A model registry that stores outcome model versions and tracks the active one."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from pitchledger.errors import ModelLoadError
from pitchledger.models.forest import OutcomeForest
from pitchledger.models.imported import ImportedPipeline
from pitchledger.sources import storage

OutcomeModel = OutcomeForest | ImportedPipeline


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only directory of model versions that assumes a single writer.

    A version is committed by its metadata file, which is written after the model. Promoting one
    adds a single pointer file, so the last active model still loads if a job fails at any point.
    """

    spark: SparkSession
    path: str

    def add(self, model: OutcomeForest, metadata: dict[str, Any]) -> int:
        """Save a model and its metadata (e.g. accuracy), and return the new version number."""
        version = self._last_number("versions") + 1
        model.save(self._folder(version))
        storage.write_json_file(
            self.spark, f"{self._folder(version)}/version.json", metadata
        )
        return version

    def describe(self, version: int) -> dict[str, Any] | None:
        """Return a version's metadata, or ``None`` if it was never committed."""
        return storage.read_json_file(
            self.spark, f"{self._folder(version)}/version.json"
        )

    def put_in_service(self, version: int) -> None:
        """Promote a committed version to be the active model."""
        if self.describe(version) is None:
            raise ModelLoadError(f"{self.path} has no complete version {version}")
        pointer_path = f"{self.path}/service/{self._last_number('service') + 1}.json"
        storage.write_json_file(self.spark, pointer_path, {"version": version})

    def version_in_service(self) -> int | None:
        """Return the active version number, or ``None`` if no version has been promoted."""
        pointer_path = f"{self.path}/service/{self._last_number('service')}.json"
        pointer = storage.read_json_file(self.spark, pointer_path)
        return pointer["version"] if pointer else None

    def load_in_service(self) -> OutcomeForest:
        """Load the active model."""
        return self.load(self.version_in_service())

    def load(self, version: int | None) -> OutcomeForest:
        """Load the given version, as returned by :meth:`version_in_service`."""
        if version is None:
            raise ModelLoadError(f"{self.path} has no model in service")
        return OutcomeForest.load(self.spark, self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/versions/{version}"

    def _last_number(self, folder: str) -> int:
        names = storage.list_names(self.spark, f"{self.path}/{folder}")
        stems = (name.removesuffix(".json") for name in names)
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def load_model(spark: SparkSession, path: str) -> OutcomeModel:
    """Load the forest or imported pipeline at ``path``, or the active model if it is a registry."""
    registry = ModelRegistry(spark, path)
    if registry.version_in_service() is not None:
        return registry.load_in_service()
    entries = storage.list_names(spark, path)
    if "stages" in entries and "model.json" not in entries:
        return ImportedPipeline.load(spark, path)
    return OutcomeForest.load(spark, path)
