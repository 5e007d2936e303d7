"""Warehouse-backed model registry. Each version stores a classifier and its scaling stages."""

import re
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel

from starmart.sources.warehouse import Warehouse
from starmart.tables import Table

PROPENSITY_MODEL = "purchase_propensity"
FORWARD_MODEL = "forward_propensity"
INPUT_SCALING = "input_scaling"

# Marker file, suffixed with the classifier name. Written last, so only complete versions have one.
_READY_MARKER = "_READY_"


class ModelNotFoundError(LookupError):
    """Raised when the requested version is not found or the registry is empty."""


@dataclass(frozen=True)
class ModelVersion:
    name: str
    number: int
    classifier: str
    model: PipelineModel


class ModelRegistry:
    """Stores and loads immutable versions of one named model."""

    def __init__(self, warehouse: Warehouse, name: str = PROPENSITY_MODEL):
        self._files = warehouse.files
        self.name = name
        self.folder = f"{warehouse.root}/ml/{name}"

    def log(self, table: Table) -> Table:
        """Scope a log table to this model, since runs for different targets are not comparable."""
        return replace(table, layer=f"ml/{self.name}")

    def register(self, model: PipelineModel, classifier: str) -> int:
        """Save and release a model as the latest version, and return its version number."""
        version = self.save(model)
        self.release(version, classifier)
        return version

    def save(self, model: PipelineModel) -> int:
        """Save a model under a unique version number. It cannot be loaded until released."""
        version_paths = self._files.glob(f"{self.folder}/version_*")
        version = 1 + max(
            (int(path.rsplit("_", 1)[1]) for path in version_paths), default=0
        )
        model.save(f"{self.folder}/version_{version}/model")
        return version

    def release(self, version: int, classifier: str) -> None:
        """Mark a saved version as ready to load."""
        self._files.write_text(
            f"{self.folder}/version_{version}/{_READY_MARKER}{classifier}"
        )

    def versions(self) -> dict[int, str]:
        """Map each released version number to its classifier name."""
        markers = self._files.glob(f"{self.folder}/version_*/{_READY_MARKER}*")
        matches = (
            re.search(rf"version_(\d+)/{_READY_MARKER}([^/]+)$", marker)
            for marker in markers
        )
        return {int(match[1]): match[2] for match in matches}

    def latest(self) -> int:
        versions = self.versions()
        if not versions:
            raise ModelNotFoundError(
                f"No model is stored in {self.folder}; run the training job first"
            )
        return max(versions)

    def load(self, version: int | None = None) -> ModelVersion:
        """Load the given model version, defaulting to the latest."""
        version = self.latest() if version is None else version
        versions = self.versions()
        if version not in versions:
            raise ModelNotFoundError(
                f"{self.folder} has versions {sorted(versions)}, not {version}"
            )
        model = PipelineModel.load(f"{self.folder}/version_{version}/model")
        return ModelVersion(self.name, version, versions[version], model)
