"""Date arithmetic and parsing of text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: yyyy-MM-dd (midnight) or yyyy-MM-dd HH:mm:ss.
_DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (``end`` not earlier);
    zone-less timestamps are compared as wall-clock times."""
    return F.timestamp_diff("DAY", _c(start), _c(end)).cast("int")


def calendar_days(start, end) -> Column:
    """Calendar days between the dates of ``start`` and ``end``."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("int")


def parse_date_text(text) -> Column:
    """TIMESTAMP_NTZ of a text in one of the accepted forms, or NULL when the
    text has another form or names an impossible calendar date."""
    t = _c(text)

    def part(i):
        return F.regexp_extract(t, _DATE_TEXT, i)

    def clock(i):
        return F.coalesce(F.nullif(part(i), F.lit("")).cast("int"), F.lit(0))

    seconds = F.coalesce(F.nullif(part(6), F.lit("")).cast("decimal(16,6)"),
                         F.lit(0).cast("decimal(16,6)"))
    built = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"),
                                     part(3).cast("int"), clock(4), clock(5), seconds)
    return F.when(t.rlike(_DATE_TEXT), built)
