"""Storage layout for all job outputs under a single root folder."""

from hashlib import sha256
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gripelens.operators.text_rules import TextRules
from gripelens.routes import Route
from gripelens.sources import schemas
from gripelens.sources.day_store import DayPartitionedStore
from gripelens.sources.folders import Folder
from gripelens.sources.model_store import ModelStore
from gripelens.sources.scratch import new_output_folder
from gripelens.sources.tables import Table
from gripelens.sources.warehouse import InputTables, Warehouse


class Workspace:
    """Access to the read-only input tables and the outputs in ``work_dir``.

    ``inputs`` is a folder path or an ``InputTables``. ``published_as`` sets the catalog name of the
    published table and the name prefix of its auxiliary tables. Without ``work_dir``, outputs go
    to that table's database location, or to a new output folder if ``published_as`` is unset.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: str | InputTables,
        work_dir: str | None = None,
        published_as: str | None = None,
    ):
        self.spark = spark
        self.inputs = (
            inputs if isinstance(inputs, InputTables) else Warehouse(spark, inputs)
        )
        self.published_as = published_as
        self.root = Folder(spark, str(work_dir)) if work_dir else self._usual_root()
        self._first_use = Lock()
        self._published: Table | None = None

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the output table stored in the folder ``name``."""
        return Table(self.root / name, schema)

    def published(self) -> Table:
        """Return the published table, seeded from the reason_predictions input on first use."""
        with self._first_use:
            if not self._published:
                folder = self.root / "reason_predictions"
                table = Table(folder, schemas.PUBLISHED, self.published_as)
                # A previous run may have stopped after committing but before updating the catalog.
                table.update_catalog()
                if not table.exists():
                    self.inputs.start_copy("reason_predictions", table)
                self._published = table
        return self._published

    def batch(self, route: Route) -> Table:
        """Return the table of extracted comments pending scoring."""
        return self.table(f"batches/{route.name}", schemas.BATCH)

    def dataset(self, route: Route, rules: TextRules | None = None) -> Table:
        """Return the prepared training dataset. Each rule set has its own table."""
        suffix = (
            f"-{sha256(rules.to_json().encode()).hexdigest()[:12]}" if rules else ""
        )
        return self.table(f"datasets/{route.name}{suffix}", schemas.DATASET)

    def outliers(self) -> Table:
        """Return the table of comments left unpublished for containing only a stock phrase."""
        return self._side_table("outliers", schemas.PUBLISHED)

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for rows rejected from ``source``."""
        return self._side_table(f"quarantine/{source}")

    def metrics(self, name: str) -> Table:
        """Return the table holding a model's latest metrics."""
        return self.table(f"metrics/{name}")

    def models(self, name: str = "reasons") -> ModelStore:
        """Return the artifact store for the named model."""
        return ModelStore(self.root / "models" / name)

    def responses_by_day(self) -> DayPartitionedStore:
        """Return the store of responses partitioned by day."""
        return DayPartitionedStore(self.root / "responses_by_day")

    def _side_table(self, name: str, schema: StructType | None = None) -> Table:
        view_name = (
            self.published_as and f"{self.published_as}_{name.replace('/', '_')}"
        )
        return Table(self.root / name, schema, view_name)

    def _usual_root(self) -> Folder:
        if not self.published_as:
            return new_output_folder(self.spark, "workspace")
        catalog = self.spark.catalog
        database, _, table_name = self.published_as.rpartition(".")
        location = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        return Folder(self.spark, unquote(location)) / f"{table_name.lower()}_workspace"
