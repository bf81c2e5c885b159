"""Date and time expressions: export date cells, London calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"

ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})Z?)?$"
_DAY, _MONTH = r"(0?[1-9]|[12]\d|3[01])", r"(0?[1-9]|1[0-2])"


def export_date_readings(raw: Column) -> tuple[Column, Column]:
    """Instants of an export date cell with a of a/b/yyyy as the day and as the month.

    ISO dates (optionally with a time, optionally ending in Z) read the same both
    ways; zone-less times are UTC.  Impossible calendar dates and anything else are null.
    """
    time = F.coalesce(F.nullif(F.substring(raw, 12, 8), F.lit("")), F.lit("00:00:00"))
    iso = F.concat(F.substring(raw, 1, 10), F.lit(" "), time, F.lit("Z"))
    iso = F.when(raw.rlike(ISO_DATE), iso).try_cast("timestamp")

    def slashes(pattern: str, order: str) -> Column:
        # Months beyond 12 never reach the cast, where each would cost an exception.
        return F.coalesce(iso, F.when(raw.rlike(pattern), F.regexp_replace(raw, pattern, f"{order} 00:00:00Z")).try_cast("timestamp"))

    year = r"(\d{4})"
    return slashes(f"^{_DAY}/{_MONTH}/{year}$", "$3-$2-$1"), slashes(f"^{_MONTH}/{_DAY}/{year}$", "$3-$1-$2")


def london_day(ts: Column) -> Column:
    """Calendar date of an instant in Europe/London (session zone is UTC)."""
    return F.to_date(F.from_utc_timestamp(ts, LONDON))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


# RFC 822 dates as found in feeds: optional weekday, numeric offset, GMT or UTC.
RFC822 = r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|GMT|UTC|UT|Z)$"
# ISO 8601 date-times: Z, an offset, or no zone (meaning UTC).
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(\.\d{1,9})?)?\s*(Z|[+-]\d{2}:?\d{2})?$"


# The commonest of these read as they are.
PLAIN_INSTANT = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?$"


def parse_feed_date(raw: Column) -> Column:
    """Instant of an RSS pubDate or Atom published value; null when unreadable."""
    s = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    rfc_text = F.replace(F.regexp_replace(s, RFC822, "$1 $2 $3 $4:$5:$6 $7"), F.lit(": "), F.lit(":00 "))
    rfc_text = F.initcap(F.regexp_replace(rfc_text, " [A-Z]+$", " +0000"))
    rfc = F.try_to_timestamp(rfc_text, F.lit("d MMM yyyy HH:mm:ss Z"))

    time_part = F.regexp_extract(s, ISO_INSTANT, 2)
    time_full = F.when(time_part == "", F.lit("00:00:00")).when(
        F.length(time_part) == 5, F.concat(time_part, F.lit(":00"))
    ).otherwise(time_part)
    frac = F.rpad(F.coalesce(F.nullif(F.regexp_extract(s, ISO_INSTANT, 3), F.lit("")), F.lit(".0")), 7, "0")
    z = F.regexp_extract(s, ISO_INSTANT, 4)
    z = F.when(z.isin("", "Z"), F.lit("+00:00")).when(
        F.length(z) == 5, F.concat(F.substring(z, 1, 3), F.lit(":"), F.substring(z, 4, 2))
    ).otherwise(z)
    iso_text = F.concat(F.regexp_extract(s, ISO_INSTANT, 1), F.lit("T"), time_full, F.substring(frac, 1, 7), z)
    iso = F.try_to_timestamp(iso_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(s.rlike(PLAIN_INSTANT), s.try_cast("timestamp")).when(s.rlike(RFC822), rfc).when(s.rlike(ISO_INSTANT), iso)
