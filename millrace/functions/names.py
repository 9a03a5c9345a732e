"""Quoting of caller-supplied column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that dots are not parsed as struct field access."""
    return f"`{name.replace('`', '``')}`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quoted(name))
