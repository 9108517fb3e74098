"""UTC time text and snapshot-id times, independent of the session time zone.

Results carry times as UTC text (``yyyy-MM-dd HH:mm:ss.SSSSSS``, dropping a
``.000000`` ending) and snapshot ids encode the UTC fetch time as
``yyyyMMdd_HHmmss``. Both are computed from epoch microseconds so that the
caller's ``spark.sql.session.timeZone`` never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
ID_PATTERN = r"^[0-9]{8}_[0-9]{6}(_test)?$"


def _day_and_time(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    tod = micros - day * F.lit(MICROS_PER_DAY)
    return day, tod


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_date_text(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd``."""
    day, _ = _day_and_time(ts)
    return F.date_from_unix_date(day.cast("int")).cast("string")


def utc_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``, dropping a ``.000000`` ending."""
    day, tod = _day_and_time(ts)
    secs = F.floor(tod / F.lit(1_000_000))
    frac = tod - secs * F.lit(1_000_000)
    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
        _two(F.floor(secs / 3600)), F.lit(":"), _two(F.floor(secs / 60) % 60), F.lit(":"), _two(secs % 60),
        F.lit("."), F.lpad(frac.cast("string"), 6, "0"),
    )
    return F.regexp_replace(text, r"\.000000$", "")


def snapshot_id_text(ts: Column, suffix: str = "") -> Column:
    """A time as a sortable snapshot id ``yyyyMMdd_HHmmss`` plus ``suffix``."""
    day, tod = _day_and_time(ts)
    secs = F.floor(tod / F.lit(1_000_000))
    return F.concat(
        F.regexp_replace(F.date_from_unix_date(day.cast("int")).cast("string"), "-", ""), F.lit("_"),
        _two(F.floor(secs / 3600)), _two(F.floor(secs / 60) % 60), _two(secs % 60), F.lit(suffix),
    )


def id_time(text: Column) -> Column:
    """The UTC instant of ``yyyyMMdd_HHmmss`` at the start of ``text``.

    NULL when the first fifteen characters are not a real calendar date and
    time of day (hours 00-23, minutes and seconds 00-59).
    """
    head = F.substring(text, 1, 15)
    shaped = head.rlike(r"^[0-9]{8}_[0-9]{6}$")

    def part(pos: int, n: int) -> Column:
        return F.substring(head, pos, n).cast("int")

    y, mo, d, h, mi, s = part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)
    valid = shaped & (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(valid, F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC")))


def id_date_text(text: Column) -> Column:
    """The first eight characters of a snapshot id as ``yyyy-MM-dd``."""
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def duckdb_utc_text(expr: str) -> str:
    """DuckDB SQL for :func:`utc_text` (``expr`` is a TIMESTAMPTZ)."""
    return (f"regexp_replace(strftime(timezone('UTC', {expr}), '%Y-%m-%d %H:%M:%S.%f'), "
            f"'\\.000000$', '')")


def duckdb_id_time(expr: str) -> str:
    """DuckDB SQL for :func:`id_time` as a UTC TIMESTAMP."""
    return f"try_strptime(left({expr}, 15), '%Y%m%d_%H%M%S')"
