"""Build large constants as a single literal to avoid one JVM call per element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, ddl: str) -> Column:
    """Convert an arbitrarily nested list or dict to a constant column of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def is_in_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate that tests a SQL expression against a large set of integers."""
    in_list = ", ".join(f"{value}L" for value in sorted(set(values)))
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)
