"""Survey responses partitioned by day, so that a daily run scans only one partition."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gripelens.functions.periods import days_between
from gripelens.sources import schemas
from gripelens.sources.folders import Folder
from gripelens.sources.frames import collect_small, create_small_df
from gripelens.sources.scratch import pin

_FEW_TASKS = 8
_STORED_SCHEMA = StructType(
    [
        *schemas.RESPONSES,
        *schemas.columns(response_day=schemas.DATE, load_id=schemas.STRING),
    ]
)


class DayPartitionedStore:
    """A Parquet table partitioned as ``response_day=<day>/load_id=<load>``.

    Each load writes only its own subpartition of the days it has rows for. Late-arriving rows
    therefore never rewrite existing data, and rerunning a load overwrites the same subpartitions.
    """

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.root = root

    def add(self, source_df: DataFrame, load_id: str) -> None:
        """Write the responses in ``source_df``, partitioned by the calendar day of end_date."""
        schemas.check_schema(source_df.schema, schemas.RESPONSES, "responses")
        df = source_df.select(*schemas.RESPONSES.names).withColumns(
            {"response_day": F.to_date("end_date"), "load_id": F.lit(load_id)}
        )
        if source_df.rdd.getNumPartitions() < _FEW_TASKS:
            # File creation dominates small loads, so parallelise it across tasks.
            df = df.repartition(_FEW_TASKS, "response_day")
        else:
            # Rebalance so that small days produce one file and large days are split across tasks.
            df = df.hint("rebalance", "response_day")
        writer = df.write.partitionBy("response_day", "load_id")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.root.path
        )

    def catch_up(self, source_df: DataFrame, load_id: str) -> DataFrame:
        """Incrementally load and return the rows of ``source_df`` not stored by any other load.

        Exact duplicates are preserved, and rows may arrive arbitrarily late. Changed days are
        detected by row count and a checksum of survey_id and loaded_at, and only those days are
        compared row by row.
        """
        day = F.to_date("end_date")
        stored_df = self.read().filter(F.col("load_id") != load_id)
        aggs = F.count("*"), F.bit_xor(F.xxhash64("survey_id", "loaded_at"))
        diff_df = (
            source_df.groupBy(day)
            .agg(*aggs)
            .subtract(stored_df.groupBy(day).agg(*aggs))
        )
        changed_days = [row[0] for row in collect_small(diff_df, "days")]

        def filter_changed_days(df: DataFrame, day_col: Column) -> DataFrame:
            is_changed = day_col.isin(changed_days) | (
                day_col.isNull() & F.lit(None in changed_days)
            )
            return df.filter(is_changed).select(*schemas.RESPONSES.names)

        existing_df = filter_changed_days(stored_df, F.col("response_day"))
        new_df = pin(filter_changed_days(source_df, day).exceptAll(existing_df))
        self.add(new_df, load_id)
        return new_df

    def read(self) -> DataFrame:
        """Read all stored responses, including the response_day and load_id partition columns."""
        if not self.root.exists():
            return create_small_df(self.spark, [], _STORED_SCHEMA)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.root.path)

    def read_days(self, start: date, end: date) -> DataFrame:
        """Read an inclusive date range without listing or scanning other partitions."""
        folders = (
            self.root / f"response_day={day}" for day in days_between(start, end)
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_small_df(self.spark, [], schemas.RESPONSES)
        return self.spark.read.schema(schemas.RESPONSES).parquet(
            *paths, recursiveFileLookup=True
        )
