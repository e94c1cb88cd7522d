"""Column expressions for the two key columns.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation and can be pushed into scans where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.config import PLACEHOLDERS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_user(c: str | Column) -> Column:
    """The watcher id without leading and trailing spaces (U+0020 only); case is kept."""
    return F.trim(_col(c))


def norm_item(c: str | Column) -> Column:
    """The category trimmed of spaces and lower-cased by Unicode rules."""
    return F.lower(F.trim(_col(c)))


def blank_user(c: str | Column) -> Column:
    """True for a non-NULL id that is empty once spaces are trimmed."""
    return _col(c).isNotNull() & (norm_user(c) == F.lit(""))


def is_valid(user: str | Column, item: str | Column, placeholders=PLACEHOLDERS,
             pattern: str = "^[a-z]", min_length: int = 3) -> Column:
    """A row is usable when both keys are present, the user is not blank and the
    normalised item is no placeholder, matches ``pattern`` and is long enough."""
    ni = norm_item(item)
    return (
        _col(user).isNotNull()
        & (norm_user(user) != F.lit(""))
        & _col(item).isNotNull()
        & ~ni.isin(list(placeholders))
        & ni.rlike(pattern)
        & (F.length(ni) >= F.lit(min_length))
    )


def invalid_reason(user: str | Column, item: str | Column, placeholders=PLACEHOLDERS,
                   pattern: str = "^[a-z]", min_length: int = 3) -> Column:
    """The first validation rule a row breaks, or NULL for a valid row."""
    ni = norm_item(item)
    return (
        F.when(_col(user).isNull(), F.lit("null_watcher"))
        .when(norm_user(user) == F.lit(""), F.lit("blank_watcher"))
        .when(_col(item).isNull(), F.lit("null_category"))
        .when(ni.isin(list(placeholders)), F.lit("placeholder_category"))
        .when(~ni.rlike(pattern), F.lit("bad_start"))
        .when(F.length(ni) < F.lit(min_length), F.lit("short_category"))
    )


def item_reason(item: str | Column, placeholders=PLACEHOLDERS, pattern: str = "^[a-z]",
                min_length: int = 3) -> Column:
    """Like ``invalid_reason`` but for the category alone (the watcher assumed valid)."""
    ni = norm_item(item)
    return (
        F.when(_col(item).isNull(), F.lit("null_category"))
        .when(ni.isin(list(placeholders)), F.lit("placeholder_category"))
        .when(~ni.rlike(pattern), F.lit("bad_start"))
        .when(F.length(ni) < F.lit(min_length), F.lit("short_category"))
    )


def split_bucket(user: str | Column, seed: int = 42) -> Column:
    """A number in [0, 10000) from the MD5 of '<seed>:<user>'.

    The first 8 hex digits are read as an unsigned number, so the bucket depends only
    on the id and the seed, never on partitioning, and any SQL engine with MD5 agrees.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(user)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
