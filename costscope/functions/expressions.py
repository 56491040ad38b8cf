"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates and months are taken in UTC whatever the session time
zone is: a timestamp is first turned into its UTC wall-clock time and only
then truncated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed as an exact decimal.  Export costs carry six decimals; the
# sum of DECIMAL(20, 6) is DECIMAL(30, 6), far beyond any realistic total.
MONEY = DecimalType(20, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A cost column as an exact decimal with six places."""
    return _col(c).cast(MONEY)


def round2(c: Column | str) -> Column:
    """Round half away from zero to two places (exact on decimals)."""
    return F.round(_col(c), 2)


def cents(c: Column | str) -> Column:
    """Round a decimal amount to cents and return it as a double.

    Adding 0.0 turns a negative zero into a plain zero.
    """
    return F.round(_col(c), 2).cast("double") + F.lit(0.0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole of two exact amounts, rounded once to two places; NULL when whole is 0.

    A decimal quotient keeps six places only, and rounding it again would turn
    12.3449996 into 12.35.  So the half hundredths that fit into the share are
    counted in whole numbers, which are exact.
    """
    part, whole = _col(part), F.nullif(_col(whole), F.lit(0))
    scaled = F.abs(part) * F.lit(20000)
    halves = (scaled - scaled % F.abs(whole)) / F.abs(whole)
    sign = F.when((part < 0) != (whole < 0), -1.0).otherwise(1.0)
    return sign * F.floor((halves + 1) / 2).cast("double") / F.lit(100.0) + F.lit(0.0)


def utc_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, a date or ISO text.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def local_time(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of an instant in the zone ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(local_time(ts, "UTC"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def week_start(ts: Column | str) -> Column:
    """The Monday of the UTC week of an instant."""
    return F.trunc(utc_date(ts), "week")


def utc_yyyymm(ts: Column | str) -> Column:
    """The UTC month of an instant as text ``YYYYMM``, as invoices name it."""
    return F.date_format(local_time(ts, "UTC"), "yyyyMM")


def last_segment(path: Column | str) -> Column:
    """Text after the last '/', the whole text when there is none."""
    return F.substring_index(_col(path), "/", -1)


def trim_blanks(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def in_business_hours(
    ts: Column | str,
    tz: str = "America/New_York",
    days: Iterable[int] = (0, 1, 2, 3, 4),
    start: int = 8,
    end: int = 18,
) -> Column:
    """True when the instant falls in local working time.

    ``days`` are weekdays with Monday as 0; the local hour must satisfy
    ``start <= hour < end``.  The offset in force at each instant applies, so
    daylight saving is honoured.  NULL instants give NULL.
    """
    lt = local_time(ts, tz)
    hour = F.hour(lt)
    return F.weekday(lt).isin(list(days)) & (hour >= start) & (hour < end)


def credits_total(credits: Column | str = "credits") -> Column:
    """Exact sum of the credit amounts of one billing row, 0 for an empty list."""
    total = DecimalType(30, 6)
    return F.coalesce(
        F.aggregate(
            _col(credits),
            F.lit(0).cast(total),
            lambda acc, c: (acc + F.coalesce(c["amount"].cast(MONEY), F.lit(0).cast(MONEY))).cast(total),
        ),
        F.lit(0).cast(total),
    )
