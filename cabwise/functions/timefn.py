"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; `value` is ISO text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """First midnight of `month` ('YYYY-MM') and of the month after it."""
    year, mon = (int(part) for part in month.split("-"))
    lower = dt.datetime(year, mon, 1)
    upper = dt.datetime(year + mon // 12, mon % 12 + 1, 1)
    return lower, upper


def day_bounds(day: str) -> tuple[dt.datetime, dt.datetime]:
    lower = dt.datetime.fromisoformat(day)
    return lower, lower + dt.timedelta(days=1)


def in_range(c: Column, lower: dt.datetime, upper: dt.datetime) -> Column:
    """Half-open range test ``lower <= c < upper`` on a zone-less timestamp.

    Written as two comparisons so the bounds reach the Parquet scan.
    """
    return (c >= ntz_literal(lower)) & (c < ntz_literal(upper))


def month_start(c: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(c), "month")


def file_month(file_name: Column) -> Column:
    """The 'YYYY-MM' a monthly trip file is named for."""
    return F.regexp_extract(file_name, r"_(\d{4}-\d{2})", 1)


def file_month_start(file_name: Column) -> Column:
    """First day of the month a monthly trip file is named for."""
    return F.to_date(F.concat(file_month(file_name), F.lit("-01")))


def _utc_instant(text: Column, pattern: str) -> Column:
    """Strictly parse text that carries an explicit UTC offset ('Z')."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def text_as_utc(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; null if invalid.

    The explicit offset keeps the result independent of the session time
    zone; the strict parser rejects impossible dates such as Feb 30.
    """
    return F.when(text.rlike(TEXT_TIME), _utc_instant(text, "yyyy-MM-dd HH:mm:ss"))


def parse_local_time(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp; null if invalid.

    Text is first checked with the strict lenient-free parser, so other
    formats and impossible dates give null instead of failing the job.
    """
    return F.when(text_as_utc(text).isNotNull(), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def local_text(c: Column, length: int = 19) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zone-less timestamp, cut to `length`.

    Casting a zone-less value to text never consults the session time zone
    (date_format would, and shifts wall times inside daylight-saving gaps).
    """
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, length)


def local_as_utc(c: Column) -> Column:
    """Read a zone-less timestamp as a UTC instant (microseconds kept)."""
    local = c.cast("timestamp_ntz")  # its fields never depend on the session time zone
    minutes = F.unix_date(local.cast("date")).cast("bigint") * F.lit(1440) + F.hour(local) * F.lit(60) + F.minute(local)
    micros = (F.date_part(F.lit("SECOND"), local) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(minutes * F.lit(60_000_000) + micros)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds (epoch seconds, time zone free)."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)
