"""Read-only access to the input tables."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gripelens.model import Model
from gripelens.session import run_concurrently
from gripelens.sources.folders import Folder
from gripelens.sources.frames import collect_small, repartition_if_small
from gripelens.sources.schemas import INPUTS, check_schema
from gripelens.sources.tables import Table

MICRO_BATCH_BYTES = 32 * 2**30


class InputTables(ABC):
    """Storage-independent interface to the tables declared in ``schemas.INPUTS``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._checked: set[str] = set()
        self._settings: dict[str, list] = {}

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema."""

    @abstractmethod
    def start_copy(self, table: str, target: Table) -> None:
        """Initialise the new table ``target`` with the rows of ``table``."""

    @abstractmethod
    def _stored_schema(self, table: str) -> StructType:
        """Return the actual schema of ``table`` in storage."""

    @abstractmethod
    def _open_stream(self, reader: DataStreamReader, table: str) -> DataFrame:
        """Open ``table`` as a streaming source using ``reader``."""

    def check(self, *tables: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has the wrong type."""

        def validate_table(table: str) -> None:
            check_schema(self._stored_schema(table), INPUTS[table], table)
            self._checked.add(table)

        unchecked = [table for table in tables if table not in self._checked]
        run_concurrently(
            self.spark,
            *(lambda table=table: validate_table(table) for table in unchecked),
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read ``table``, repartitioning it if it is too small to use all cores."""
        return repartition_if_small(self.read(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a file stream with a bounded micro-batch size."""
        if files_per_batch:
            reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = self.spark.readStream.option(
                "maxBytesPerTrigger", MICRO_BATCH_BYTES
            )
        return self._open_stream(reader, table)

    def site_routes(self, *routes: str) -> dict[str, str]:
        """Return the site-to-route mapping, optionally filtered to ``routes``."""
        rows = self._setting("site_routes")
        return {
            row.site: row.route for row in rows if not routes or row.route in routes
        }

    def stop_words(self) -> dict[str, list[str]]:
        """Return the stop words for each route."""
        words_by_route = defaultdict(list)
        for row in self._setting("stop_words"):
            words_by_route[row.route].append(row.word)
        return dict(words_by_route)

    def model(self) -> Model:
        """Load the stored classifiers for all routes."""
        return Model.from_tables(self.read("model_classes"), self.read("model_terms"))

    def _setting(self, table: str) -> list:
        if table not in self._settings:
            self._settings[table] = collect_small(self.read(table), f"rows in {table}")
        return self._settings[table]


class Warehouse(InputTables):
    """A folder with one ``<table>.parquet`` file or folder per input table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.root = Folder(spark, str(path))

    def location(self, table: str) -> Folder:
        """Return the storage location of ``table``."""
        return self.root / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUTS[table]).parquet(self.location(table).path)

    def start_copy(self, table: str, target: Table) -> None:
        target.start_from([self.location(table).qualified()])

    def _stored_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(self.location(table).path).schema

    def _open_stream(self, reader: DataStreamReader, table: str) -> DataFrame:
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.schema(INPUTS[table]).parquet(
            (self.root / f"{{{table}.parquet}}").path
        )


class NamedTables(InputTables):
    """Inputs backed by catalog tables or views. ``names`` maps each input to its catalog name."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str]):
        super().__init__(spark)
        self.names = names

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "NamedTables":
        """Return the inputs under their default table names in ``database``."""
        return cls(spark, {table: f"{database}.{table}" for table in INPUTS})

    def read(self, table: str) -> DataFrame:
        self.check(table)
        return self.spark.table(self.names[table]).select(*INPUTS[table].names)

    def start_copy(self, table: str, target: Table) -> None:
        target.replace(self.read(table), "history")

    def _stored_schema(self, table: str) -> StructType:
        return self.spark.table(self.names[table]).schema

    def _open_stream(self, reader: DataStreamReader, table: str) -> DataFrame:
        self.check(table)
        return reader.table(self.names[table]).select(*INPUTS[table].names)
