"""Column expressions that run in the JVM and return null instead of raising on invalid values."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a single literal from a list or dict. `F.lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
