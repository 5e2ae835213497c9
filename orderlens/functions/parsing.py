"""Parsing of the raw text columns: order dates, customer ids, report dates.

All parsing is column expressions (regular expressions and
``try_make_timestamp_ntz``), so it runs inside whole-stage code generation and
never depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outer white space in any script: spaces, tabs, newlines, no-break spaces.
OUTER_SPACE = r"(?U)^\s+|\s+$"

# Accepted order date layouts, matched against the whole text.
ISO_DATETIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
DAY_FIRST_DATE = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"

# A customer id: digits, optionally followed by a decimal point and zeros.
WHOLE_NUMBER = r"^(\d+)(\.0*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(as_of: str | datetime | Column | None) -> Column:
    """A report's "now" as a timestamp; the run's clock if none is given."""
    if as_of is None:
        return F.localtimestamp()
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def _fields(parts: Column) -> list[Column]:
    """The numbers of a date text split on '-', ' ' and ':', as ints."""
    return [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in range(1, 7)]


def _split_date(text: Column) -> Column:
    return F.split(text, "[- :]")


def order_date_from_parts(text: Column, parts: Column) -> Column:
    """The timestamp of a raw order date text, given its split numbers."""
    y, mo, d, h, mi, sec = _fields(parts)
    iso = F.try_make_timestamp_ntz(y, mo, d, h, mi, sec)
    dmy = F.try_make_timestamp_ntz(d, mo, y, F.lit(0), F.lit(0), F.lit(0))
    return (F.when(text.rlike(ISO_DATETIME) & (sec < 60), iso)
            .when(text.rlike(DAY_FIRST_DATE), dmy))


def parse_order_date(c: str | Column) -> Column:
    """Raw order date text to TIMESTAMP_NTZ, or null.

    ``yyyy-M-d H:m:s`` keeps its time; ``d-M-yyyy`` means midnight. Anything
    else, including a bare ``yyyy-MM-dd`` and impossible dates or times
    (31-02-2024, month 13, hour 24, second 60), is null. The layout is
    checked with one anchored pattern each. On whole tables prefer
    ``with_order_date``, which splits each text once.
    """
    text = _col(c)
    return order_date_from_parts(text, _split_date(text))


def with_order_date(df: DataFrame, raw: str = "order_date",
                    out: str = "order_date") -> DataFrame:
    """Replace (or add) ``out`` with the parsed timestamp of column ``raw``.

    Two projections: the text is split once into a helper column, then the
    timestamp is built from it. A single expression would repeat the split
    in every branch that reads a number.
    """
    parts = "_order_date_parts"
    split = df.withColumn(parts, _split_date(F.col(raw)))
    return split.withColumn(out, order_date_from_parts(F.col(raw), F.col(parts))) \
        .drop(parts)


def parse_iso_date(c: str | Column) -> Column:
    """Trimmed ``yyyy-M-d`` text naming a real calendar day, else null."""
    text = strip_outer_space(_col(c))
    y, mo, d = _fields(_split_date(text))[:3]
    parsed = F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(ISO_DATE), F.to_date(parsed))


def parse_customer_id(c: str | Column) -> Column:
    """Raw customer id text to BIGINT; null when missing or unreadable.

    ``195`` and ``195.0`` (ids that went through a float column) give 195;
    null, empty, blank or any other text give null.
    """
    text = strip_outer_space(_col(c))
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(WHOLE_NUMBER), digits.try_cast("bigint"))


def month_text(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")
