"""Lossless reading and writing of pipe-delimited text files.

Each record occupies one line, which keeps files splittable. In string values, line breaks, NUL
and backslashes are written as backslash escapes. Fields containing pipes or quotes are quoted,
with embedded quotes doubled. Null is encoded as a backslash followed by N.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Encode backslashes in octal so that every backslash in a file starts an escape sequence.
_ESCAPES = (("\\", r"\134"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\000"))

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``, with a header line in every file."""
    _replace_in_string_columns(df, _ESCAPES).write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read pipe-delimited files, failing if a header or record does not match ``schema``."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    df = spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
    return _replace_in_string_columns(
        df, [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        f.name: F.col(f.name) for f in df.schema if isinstance(f.dataType, StringType)
    }
    for old, new in replacements:
        old, new = F.lit(old), F.lit(new)
        string_cols = {
            name: F.replace(col, old, new) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)
