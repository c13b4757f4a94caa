"""Key normalisation, version tests and the age order of point rows.

Spark's ``trim`` removes leading and trailing U+0020 spaces only; tabs and
no-break spaces stay, which is the behaviour the keys rely on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmend import config

# Columns that decide which registration of a point is the oldest.
AGE_COLUMNS = ("created_date", "objectid", "row_id")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sp_trim(c: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only)."""
    return F.trim(col(c))


def norm(c: str | Column) -> Column:
    """Merge key of a text value: upper(trim(c))."""
    return F.upper(F.trim(col(c)))


def census_project(c: str | Column = "projeto") -> Column:
    """Project part of the census key: trimmed but case-sensitive."""
    return sp_trim(c)


def current_start() -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{config.CURRENT_DATE_TEXT} 00:00:00'")


def current_sentinel() -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{config.CURRENT_SENTINEL_TEXT}'")


def is_current(c: str | Column = "gdb_to_date") -> Column:
    """True when the version's end falls on 9999-12-31.

    Written as a range test rather than ``to_date(c) = date`` so that the
    predicate is pushed into the Parquet scan and prunes row groups.
    """
    return col(c) >= current_start()


def ntz(value: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value).cast("timestamp_ntz")


def age_order(prefix: str = "", columns=AGE_COLUMNS) -> list[Column]:
    """Sort order oldest first: dates ascending with NULL last, then ids."""
    return [F.col(prefix + c).asc_nulls_last() for c in columns]


def age_struct(prefix: str = "", columns=AGE_COLUMNS, carry: tuple[str, ...] = ()) -> Column:
    """A struct whose natural ordering equals ``age_order``.

    ``min`` over it picks the oldest row in a partial (map-side combined)
    aggregate; each column is preceded by its NULL flag so that NULL sorts
    last. ``carry`` columns ride along and are not part of the order.
    """
    fields = []
    for c in columns:
        fields.append(F.col(prefix + c).isNull().alias(f"_n_{c}"))
        fields.append(F.col(prefix + c).alias(c))
    for c in carry:
        fields.append(F.col(prefix + c).alias(c))
    return F.struct(*fields)


def changed(a: str | Column, b: str | Column) -> Column:
    """NULL-safe inequality."""
    return ~col(a).eqNullSafe(col(b))
