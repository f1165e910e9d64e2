"""Parsing and casting of raw text columns, strict or lenient.

Strict parsers fail the job on text that is present but malformed, because a
silently missing audit time would change which record counts as the latest.
Lenient parsers turn junk into NULL and never fail, because typed dates on
historical documents are expected to be dirty.  Every value is parsed on its
own; no format is guessed from other rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from sanitas.functions.values import as_column

# Audit times are written as "YYYY-MM-DD HH:MM:SS UTC", with a fraction if they have one (a strict datetime pattern).
AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS] 'UTC'"
# A typed menu date: "YYYY-MM-DD", optionally with "THH:MM:SS" and a "Z".
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?$"
# Dates outside the span of nanosecond timestamps are treated as typos.
PLAUSIBLE_DATE_MIN = _dt.date(1677, 9, 22)
PLAUSIBLE_DATE_MAX = _dt.date(2262, 4, 11)
# Integer text, optionally with a fraction made only of zeros ("12.0").
INTEGER_TEXT_PATTERN = r"^([+-]?\d+)(\.0*)?$"



def strip_space(value) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(as_column(value), r"^\s+|\s+$", "")


def utc_wall_clock(instant) -> Column:
    """A zoned timestamp as a timestamp_ntz holding its UTC wall-clock value.

    Independent of the session time zone: the instant's microseconds since
    the epoch are added to the epoch without zone conversion.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(instant)), epoch)


def parse_utc_timestamp(value, source_type: DataType = StringType(), what: str = "audit time") -> Column:
    """Strictly parse "YYYY-MM-DD HH:MM:SS UTC" text into a UTC timestamp_ntz.

    NULL stays NULL; a present text that does not parse (including impossible
    days) raises an error when the row is evaluated, whatever the session's
    ANSI setting.  Already parsed columns pass through (zoned ones as their
    UTC wall clock).
    """
    col = as_column(value)
    if isinstance(source_type, TimestampNTZType):
        return col
    if isinstance(source_type, TimestampType):
        return utc_wall_clock(col)
    parsed = F.to_timestamp_ntz(F.trim(col), F.lit(AUDIT_TIME_FORMAT))
    return (F.when(col.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparseable {what}: "), col)))
            .otherwise(parsed))


def parse_date_lenient(value, earliest: _dt.date = PLAUSIBLE_DATE_MIN,
                       latest: _dt.date = PLAUSIBLE_DATE_MAX) -> Column:
    """Leniently parse an ISO date text; junk and implausible dates give NULL.

    Accepts "YYYY-MM-DD" optionally followed by "THH:MM:SS" and "Z", after
    removing surrounding white space; keeps the date part.  Impossible days
    (1901-02-30) and dates outside [earliest, latest] give NULL.  Never fails.
    """
    text = strip_space(value)
    day = F.when(text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))
    return F.when(day.between(F.lit(earliest), F.lit(latest)), day)


def to_long_lenient(value) -> Column:
    """Integer text (sign, digits, optional all-zero fraction) as bigint, else NULL.

    Each value is cast on its own; out-of-range integers and any other text
    (``ps_1234``, ``12.5``) give NULL, never an error.
    """
    whole = F.regexp_extract(strip_space(value), INTEGER_TEXT_PATTERN, 1)
    return F.when(whole != "", whole.try_cast("bigint"))


def cast_exact(value, target: str, source_type: str | None = None, what: str = "value") -> Column:
    """Cast that fails the job when a present value does not convert exactly.

    A value converts exactly when the cast succeeds and, for numeric sources
    (``source_type``), casting back gives the original value.
    """
    col = as_column(value)
    converted = col.try_cast(target)
    lossless = converted.isNotNull()
    if source_type is not None:
        lossless = lossless & F.coalesce(converted.cast(source_type) == col, F.lit(False))
    return (F.when(col.isNotNull() & ~lossless,
                   F.raise_error(F.concat(F.lit(f"cannot cast {what} to {target}: "),
                                          col.cast("string"))))
            .otherwise(converted))
