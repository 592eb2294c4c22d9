"""Parsing of raw export text into typed work-order columns.

All parsing is expression-level (regex guards + ``try_cast``), so malformed
values become null without failing the job and without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def empty_to_null(c: Column) -> Column:
    """'' becomes null; any other text is kept exactly."""
    return F.when(c != F.lit(""), c)


def parse_timestamp(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', the same with 'T', or 'YYYY-MM-DD' (midnight); else null."""
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_level(c: Column) -> Column:
    """The trimmed text as a number; an integral value becomes int ('3.0' -> 3), else null."""
    d = F.trim(c).try_cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 2**31), d.cast("int"))


def parse_cost(c: Column) -> Column:
    """A plain decimal with '.' and an optional sign; anything else ('1 234,50', 'n/a') is null."""
    return F.when(c.rlike(_DECIMAL_PATTERN), c.try_cast("double"))
