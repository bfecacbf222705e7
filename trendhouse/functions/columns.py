"""Column expressions shared by the jobs; all run inside the JVM.

Spark runs with ANSI mode, where a plain cast of bad text raises.  Every
parse here is gated by a pattern and uses ``try_cast`` so bad input turns
into NULL (or 0 for durations) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain base-10 integer text, optionally signed.
INTEGER_TEXT = r"^-?[0-9]+\z"
# ISO-8601 instant with a Z or +hh:mm offset; the fraction is optional.
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# ISO-8601 duration P[nW][nD][T[nH][nM][nS]]; groups 1-5 are weeks..seconds.
ISO_DURATION_TEXT = r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\z"
# Seconds per week, day, hour, minute and second, in that order.
DURATION_UNIT_SECONDS = [604800, 86400, 3600, 60, 1]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text) -> Column:
    """BIGINT for plain integer text; NULL for "", "n/a", NULL or overflow."""
    t = col_of(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")).cast("bigint")


def parse_instant(text) -> Column:
    """TIMESTAMP from ISO-8601 text with Z or an offset; other text gives NULL."""
    t = col_of(text)
    return F.when(t.rlike(ISO_INSTANT_TEXT), t.try_cast("timestamp")).cast("timestamp")


def duration_seconds(text) -> Column:
    """Seconds in an ISO-8601 duration; NULL, unreadable or overflowing text gives 0."""
    t = col_of(text)
    total = F.lit(0).cast("bigint")
    for group, unit in enumerate(DURATION_UNIT_SECONDS, start=1):
        digits = F.regexp_extract(t, ISO_DURATION_TEXT, group)
        part = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(part, F.lit(unit).cast("bigint")))
    return F.coalesce(F.when(t.rlike(ISO_DURATION_TEXT), total), F.lit(0).cast("bigint"))


def date_key(d) -> Column:
    """Integer yyyyMMdd key of a date."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")


def calendar_columns(d) -> dict[str, Column]:
    """Calendar attributes of the date dimension.

    ``week`` is the ISO-8601 week while ``year`` is the calendar year, so
    2024-12-30 is week 1 of year 2024.
    """
    c = col_of(d)
    return {
        "date_key": date_key(c),
        "day": F.dayofmonth(c),
        "day_name": F.date_format(c, "EEEE"),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "month_name": F.date_format(c, "MMMM"),
        "quarter": F.quarter(c),
        "year": F.year(c),
    }


def names_differ(a, b) -> Column:
    """True when two names differ, treating NULL and "" as the same name."""
    return F.coalesce(col_of(a), F.lit("")) != F.coalesce(col_of(b), F.lit(""))


def month_text(d) -> Column:
    return F.date_format(col_of(d), "yyyy-MM")


def nulls_last(*cols) -> list[Column]:
    """Struct fields that sort the given columns ascending with NULLs last."""
    out = []
    for c in cols:
        cc = col_of(c)
        out += [cc.isNull(), cc]
    return out


def newest_first(ts) -> Column:
    """Sort field putting later timestamps first and NULL timestamps last."""
    return F.coalesce(-F.unix_micros(col_of(ts)), F.lit(2**63 - 1))


def iso_utc_text(ts) -> Column:
    """Timestamp as ISO-8601 text with a +00:00 offset, microseconds when present."""
    t = col_of(ts)
    return F.when(
        F.unix_micros(t) % 1000000 == 0,
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'+00:00'"),
    ).otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"))
