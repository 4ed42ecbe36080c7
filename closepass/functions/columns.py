"""Scalar column functions.

Every function here builds a Spark ``Column`` from built-in expressions, so
the work stays inside whole-stage code generation; nothing calls Python per
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Decimal number text: optional sign, digits with at most one point, optional
# exponent, surrounded by any white space.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


# The three text forms used for dates, file names and reports.
DAY_FORMAT = "yyyy-MM-dd"
STAMP_FORMAT = "yyyyMMdd_HHmmss"
FULL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_element(c: Column | str, i: int | Column) -> Column:
    """Zero-based element of an array; out of range or negative gives null."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.when(idx >= 0, F.get(_col(c), idx))


def cast_double(c: Column | str) -> Column:
    """Lenient number text to double: null instead of an error.

    Accepts white space around an optionally signed decimal with an optional
    exponent; rejects everything else (including ``NaN``, ``Infinity``, hex
    and Java type suffixes, which a plain cast would accept).
    """
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def number_or_null(c: Column | str) -> Column:
    """A double column with NaN turned into null (the input is referenced once)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def extract_keyed_number(c: Column | str, key: str) -> Column:
    """Number after the first ``key=`` in ``{k=v, ...}`` text, digits and dots only.

    No sign or exponent is accepted: ``key=-5`` gives null and
    ``key=1.4E+01`` gives 1.4; an unreadable run such as ``1.2.3`` is null.
    """
    c = _col(c)
    marker = f"{key}="
    pos = F.instr(c, marker)
    rest = c.substr(pos + F.lit(len(marker)), F.lit(1 << 30))
    run = F.regexp_extract(rest, r"^([0-9.]+)", 1)
    return F.when((pos > 0) & (run != ""), run.try_cast("double"))


def cast_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Double to DECIMAL(p, s), half-up from its shortest text; null if it does not fit.

    Going through text rounds the printed value rather than the binary one,
    so 1.0000005 becomes 1.000001.  NaN gives null.
    """
    return number_or_null(c).cast("string").try_cast(T.DecimalType(precision, scale))


def fits_decimal_or_missing(c: Column | str, precision: int, scale: int) -> Column:
    """True when a double fits DECIMAL(p, s) after rounding, or is null or NaN (nothing to store)."""
    c = _col(c)
    return F.isnull(c) | F.isnan(c) | cast_decimal(c, precision, scale).isNotNull()


def cast_boolean(c: Column | str, null_as: bool) -> Column:
    """Flag text ``True``/``False`` (or a boolean) to a non-null boolean."""
    c = _col(c)
    text = c.cast("string")
    parsed = F.when(text.isin("True", "true"), F.lit(True)).when(
        text.isin("False", "false"), F.lit(False)
    )
    return F.coalesce(parsed, F.lit(null_as))


def parse_flag_text(c: Column | str) -> Column:
    """Staged flag text: exactly ``True`` or ``False``, anything else null."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else (invalid days too) gives null."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(c, F.lit(DAY_FORMAT)).cast("date")
    )


def lookback_start(run_date: Column | str, days: int = 7) -> Column:
    """First requested feed date of a run: ``run_date - days`` as text."""
    return F.date_format(F.date_sub(parse_date(run_date), days), DAY_FORMAT)


def lookback_range(end: str | dt.date, start: str | dt.date | None = None, days: int = 7) -> tuple[str, str]:
    """Requested range ``[end - days, end]`` (or an explicit start), as text.

    A start after the end is an error.
    """
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    if start is None:
        start_d = end_d - dt.timedelta(days=days)
    else:
        start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    if start_d > end_d:
        raise ValueError(f"start date {start_d} is after end date {end_d}")
    return start_d.isoformat(), end_d.isoformat()


def utc_wall_clock(ts: Column | str, session_zone: str) -> Column:
    """A timestamp as its UTC wall-clock time, whatever the session zone."""
    local = _col(ts).cast("timestamp_ntz")
    if session_zone in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return local
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), local)


def format_datetime(ts: Column | str, pattern: str, session_zone: str = "UTC") -> Column:
    """Format an instant in UTC with a Spark datetime pattern."""
    return F.date_format(utc_wall_clock(ts, session_zone), pattern)


def case_indicator(predicate: Column) -> Column:
    """1 when the predicate holds; 0 when it is false or null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def descending_text_key(c: Column | str) -> Column:
    """A text whose binary order is the reverse of ``c``'s binary order.

    Lets ``max``/``min`` of a struct mix ascending and descending text
    fields.  The UTF-8 bytes are written as hex digits, each digit is
    complemented, and a terminator above every digit is appended so that a
    prefix sorts after its extensions.
    """
    hexed = F.hex(F.encode(_col(c), "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A load clock as a timestamp literal; naive values and text are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
