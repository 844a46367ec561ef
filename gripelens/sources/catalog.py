"""Register tables and views in the session catalog so they can be queried with SQL."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gripelens.sources.folders import Folder


def create_database(name: str, location: Folder) -> None:
    """Create the database ``name`` at ``location`` if it does not already exist."""
    path = location.qualified().replace("\\", "\\\\").replace("'", "\\'")
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(name)} LOCATION '{path}'"
    )


def register_parquet(name: str, location: Folder) -> None:
    """Register the Parquet files at ``location`` as an external (unmanaged) table."""
    location.spark.catalog.createTable(name, location.qualified(), "parquet")


def point_view_at(
    spark: SparkSession, name: str, columns: Sequence[str], folders: Sequence[str]
) -> None:
    """Create or update the view ``name`` over Parquet ``folders`` in one catalog operation.

    If a table with that name exists, the call fails and leaves the table unchanged.
    """
    by_parent = defaultdict(list)
    for folder in folders:
        parent, _, basename = folder.rpartition("/")
        by_parent[parent].append(basename)
    globs = (f"{parent}/{{{','.join(names)}}}" for parent, names in by_parent.items())
    select_list = ", ".join(map(_quote_identifier, columns))
    query = " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{_quote_identifier(glob)}" for glob in globs
    )
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE OR REPLACE"
    spark.sql(f"{command} VIEW {_quote_qualified_name(name)} AS {query}")


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(part: str) -> str:
    return f"`{part.replace('`', '``')}`"
