"""Helpers for embedding small Python values in a query plan as literals."""

import json
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup(mapping: Mapping, key: Column | str, value_type: str) -> Column:
    """Return ``mapping[key]`` or null for a string or integer key, avoiding a small-table join."""
    key = F.col(key) if isinstance(key, str) else key
    map_literal = typed_literal(dict(mapping), f"map<string,{value_type}>")
    return F.try_element_at(map_literal, key.cast("string"))


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
