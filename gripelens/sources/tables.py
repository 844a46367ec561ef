"""Parquet tables with atomic commits.

An interrupted Parquet overwrite or append leaves a partially written table. Instead, Spark writes
each load to a new folder, and a small numbered commit file then lists the folders that make up
the table. Files are never modified or deleted, so a job can safely read the table it overwrites.

Concurrent writes are detected by a rename that fails if the target exists. This is atomic on HDFS;
on storage without an atomic rename, run a single writer per table.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gripelens.errors import ConcurrentWriteError, EmptyDatasetError
from gripelens.sources.catalog import point_view_at
from gripelens.sources.folders import Folder
from gripelens.sources.frames import create_small_df
from gripelens.sources.schemas import check_schema

# Placeholder folder recorded for overwrite loads, whose rows are never read back by load ID.
_NOT_KEPT = ""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders, plus the ID and folder of the load that produced it."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, str] = field(default_factory=dict)


class Versions:
    """The commit files under ``root``, plus a marker file for each load ID before the latest.

    A load's marker is written before the next commit, so every load is recorded continuously and
    permanently while the commit files stay small.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._commits = root / "_commits"
        self._markers = root / "_loads"

    def current(self) -> TableVersion:
        """Return the latest version, or version 0 before the first commit."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        upper_bound = next(2**power for power in count() if self._is_free(2**power))
        return self.at(
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def at(self, number: int) -> TableVersion:
        """Return the given version, or an empty version 0 if it does not exist."""
        if self._is_free(number):
            return TableVersion()
        return TableVersion(
            **json.loads(self._commits.read_text(_commit_file_name(number)))
        )

    def folder_of(self, load_id: str, latest: TableVersion) -> str | None:
        """Return the folder committed by ``load_id``, or None if it was never committed."""
        if load_id in latest.loads:
            return latest.loads[load_id]
        marker = load_id.encode().hex()
        return (
            self._markers.read_text(marker)
            if (self._markers / marker).exists()
            else None
        )

    def load_ids(self) -> set[str]:
        """Return the IDs of all loads ever committed."""
        latest = self.current()
        markers = filter(str.isalnum, self._markers.names())
        return {*latest.loads, *(bytes.fromhex(marker).decode() for marker in markers)}

    def new_folder(self) -> Folder:
        """Return a unique data folder that is invisible to readers until it is committed."""
        return (
            Folder(self.root.spark, self.root.qualified()) / f"load-{uuid.uuid4().hex}"
        )

    def commit(
        self, after: TableVersion, folders: list[str], loads: dict[str, str]
    ) -> None:
        """Commit ``folders`` as the next version, provided ``after`` is still the latest."""
        for load_id, folder in after.loads.items():
            self._markers.create_text(load_id.encode().hex(), folder)
        version = TableVersion(after.number + 1, folders, loads)
        if not self._commits.create_text(
            _commit_file_name(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"{self.root.path} was changed by another run; run again"
            )

    def _is_free(self, number: int) -> bool:
        return not (self._commits / _commit_file_name(number)).exists()


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


class Table:
    """A versioned table owned by a job. If ``name`` is set, a catalog view exposes it to SQL.

    Appends and overwrites accept a ``load_id`` for idempotency: an already committed load is
    skipped, so job restarts and micro-batch replays are safe. When writing rows derived from the
    table itself, pass the version they were read from as ``after``. The write then fails if
    another run has committed in the meantime.
    """

    def __init__(
        self, root: Folder, schema: StructType | None = None, name: str | None = None
    ):
        self.spark = root.spark
        self.root = root
        self.schema = schema
        self.name = name
        self._versions = Versions(root)

    def version(self) -> TableVersion:
        """Return the current table version."""
        return self._versions.current()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version().number > 0

    def start_from(self, folders: Iterable[str]) -> "Table":
        """Initialise a new table as a shallow clone of ``folders``, leaving them unmodified."""
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self._versions.commit(TableVersion(), list(folders), {})
            self.update_catalog()
        return self

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan((version or self.version()).folders)

    def read_since(self, version: TableVersion) -> DataFrame:
        """Read the current rows written after ``version``; after an overwrite, that is all rows."""
        return self._scan(sorted(set(self.version().folders) - set(version.folders)))

    def load_ids(self) -> set[str]:
        """Return the IDs of all loads committed to the table."""
        return self._versions.load_ids()

    def read_loads(self, load_ids: Iterable[str]) -> DataFrame:
        """Read the rows appended by these loads, even if the table has since been overwritten."""
        latest = self.version()
        folders = (self._versions.folder_of(load_id, latest) for load_id in load_ids)
        return self._scan([folder for folder in folders if folder])

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        after: TableVersion | None = None,
    ) -> DataFrame:
        """Append ``df``, matching columns by name, and return its rows as stored."""
        return self._write(df, load_id, after, keep_old=True)

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        after: TableVersion | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the table as stored."""
        return self._write(df, load_id, after, keep_old=False)

    def unused_folders(self) -> list[str]:
        """List folders unused by ``read`` and ``read_loads``, for a storage lifecycle policy.

        A running job may still be writing to one, so only expire those older than any active run.
        """
        root = Folder(self.spark, self.root.qualified())
        load_folders = {
            (root / name).path for name in root.names() if name.startswith("load-")
        }
        load_ids, latest = self.load_ids(), self.version()
        appended_folders = {
            self._versions.folder_of(load_id, latest) for load_id in load_ids
        }
        return sorted(load_folders - set(latest.folders) - appended_folders)

    def update_catalog(self) -> None:
        """Point the table's catalog view, if it has one, at the latest version."""
        synced_version = 0
        while self.name and (latest := self.version()).number > synced_version:
            columns = (self.schema or self.read(latest).schema).names
            point_view_at(self.spark, self.name, columns, latest.folders)
            synced_version = latest.number

    def _write(
        self,
        df: DataFrame,
        load_id: str | None,
        after: TableVersion | None,
        keep_old: bool,
    ) -> DataFrame:
        if self.schema:
            check_schema(df.schema, self.schema, self.root.path)
            df = df.selectExpr(*self.schema.names)
        folder = self._commit_once(df, load_id, after, keep_old)
        self.update_catalog()
        if folder:
            return self.spark.read.schema(df.schema).parquet(folder)
        return self.read_loads([load_id]) if keep_old else self.read()

    def _commit_once(
        self,
        df: DataFrame,
        load_id: str | None,
        after: TableVersion | None,
        keep_old: bool,
    ) -> str | None:
        """Write and commit ``df``. Return its folder, or None if the load was already committed."""

        def is_committed(latest: TableVersion) -> bool:
            return (
                bool(load_id) and self._versions.folder_of(load_id, latest) is not None
            )

        if is_committed(self.version()):
            return None
        folder = self._versions.new_folder().path
        df.write.parquet(folder)
        loads = {load_id: folder if keep_old else _NOT_KEPT} if load_id else {}
        while not is_committed(base_version := after or self.version()):
            folders = [*base_version.folders, folder] if keep_old else [folder]
            try:
                self._versions.commit(base_version, folders, loads)
                return folder
            except ConcurrentWriteError:
                if after or self.version() == base_version:
                    raise
        return None

    def _scan(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders)
        if self.schema:
            return create_small_df(self.spark, [], self.schema)
        raise EmptyDatasetError(f"nothing has been stored in {self.root.path}")
