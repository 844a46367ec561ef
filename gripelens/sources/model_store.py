"""Model artifacts: one self-contained folder per route and version."""

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import Observation
from pyspark.sql import functions as F

from gripelens.errors import InvalidModelError
from gripelens.model import Model
from gripelens.operators.text_rules import TextRules
from gripelens.session import run_concurrently
from gripelens.sources import schemas
from gripelens.sources.folders import Folder
from gripelens.sources.tables import Versions

_TABLE_SCHEMAS = {
    "model_classes": schemas.MODEL_CLASSES,
    "model_terms": schemas.MODEL_TERMS,
}
_MANIFEST_FILE = "manifest.json"
_TEXT_RULES_FILE = "text_rules.json"


class ModelStore:
    """A versioned model registry with one active version per route.

    An artifact contains a model's two Parquet tables, its optional text rules, and a manifest of
    their sizes. Artifacts are immutable, and activating one is a single commit that references it.
    """

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.root = root

    def save(self, model: Model) -> None:
        """Validate and store ``model``, then activate it for each of its routes."""
        for route, version in self.add(model).items():
            self.put_in_service(route, version)

    def add(self, model: Model) -> dict[str, int]:
        """Validate and store ``model`` without activating it. Return each route's new version."""
        writes = [
            partial(self._write, route, model.only(route)) for route in model.classes
        ]
        versions = {}
        for route, folder in zip(model.classes, run_concurrently(self.spark, *writes)):
            latest = self._stored(route).current()
            self._stored(route).commit(latest, [folder.path], {})
            versions[route] = latest.number + 1
        return versions

    def put_in_service(self, route: str, version: int) -> None:
        """Activate ``version`` so that ``load`` returns it. Pass an older version to roll back."""
        folder = self.artifact(route, version)
        active_log = Versions(self.root / route)
        active_log.commit(active_log.current(), [folder.path], {})

    def version_in_service(self, route: str) -> int | None:
        """Return the route's active version number, or None if no version is active."""
        active_paths = Versions(self.root / route).current().folders
        version_log = self._stored(route)
        versions_desc = range(version_log.current().number, 0, -1)
        return next(
            (n for n in versions_desc if version_log.at(n).folders == active_paths),
            None,
        )

    def load(self, *routes: str) -> Model:
        """Load the active model for ``routes``. Raise if it is missing, incomplete or unknown."""
        return self._read({route: self.artifact(route) for route in routes})

    def load_version(self, route: str, version: int) -> Model:
        """Load a specific version of the route's model, whether or not it is active."""
        return self._read({route: self.artifact(route, version)})

    def artifact(self, route: str, version: int | None = None) -> Folder:
        """Return a version's artifact folder, validated against its manifest.

        Defaults to the active version.
        """
        get_active = Versions(self.root / route).current
        folders = (
            get_active() if version is None else self._stored(route).at(version)
        ).folders
        if not folders:
            raise InvalidModelError(f"no model of route {route!r} in {self.root.path}")
        folder = Folder(self.spark, folders[0])
        if not (folder / _MANIFEST_FILE).exists() or folder.read_text(
            _MANIFEST_FILE
        ) != _build_manifest(folder):
            raise InvalidModelError(f"the artifact {folder.path} is incomplete")
        return folder

    def _stored(self, route: str) -> Versions:
        return Versions(self.root / route / "versions")

    def _read(self, artifacts: dict[str, Folder]) -> Model:
        classes_df, terms_df = (
            self.spark.read.schema(schema).parquet(
                *((folder / table).path for folder in artifacts.values())
            )
            for table, schema in _TABLE_SCHEMAS.items()
        )
        rules = {
            route: TextRules.from_json(folder.read_text(_TEXT_RULES_FILE))
            for route, folder in artifacts.items()
            if (folder / _TEXT_RULES_FILE).exists()
        }
        return replace(Model.from_tables(classes_df, terms_df), text_rules=rules)

    def _write(self, route: str, model: Model) -> Folder:
        folder = Versions(self.root / route).new_folder()
        metrics = Observation()
        terms_df = model.terms.observe(
            metrics, F.count_if(~model.is_sound_term()).alias("n_unsound")
        )
        run_concurrently(
            self.spark,
            lambda: model.class_table()
            .coalesce(1)
            .write.parquet((folder / "model_classes").path),
            lambda: terms_df.write.parquet((folder / "model_terms").path),
        )
        if n_invalid := metrics.get["n_unsound"]:
            raise InvalidModelError(
                f"{n_invalid} terms of route {route!r} lack a finite idf or weight for each class"
            )
        if route in model.text_rules:
            folder.create_text(_TEXT_RULES_FILE, model.text_rules[route].to_json())
        folder.create_text(_MANIFEST_FILE, _build_manifest(folder))
        return folder


def _build_manifest(folder: Folder) -> str:
    sizes = {
        name: (folder / name).size() for name in (*_TABLE_SCHEMAS, _TEXT_RULES_FILE)
    }
    return json.dumps({"bytes": {name: size for name, size in sizes.items() if size}})
