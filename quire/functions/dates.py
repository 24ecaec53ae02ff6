"""Date expressions: parsing of ISO, mail-style and bare-year text, and the
elapsed-day count. Every timestamp is built from its parts with an explicit
UTC zone, so results do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default reference time ("now") of enrichment: 2026-01-01 00:00:00 UTC.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)

#: ISO 8601 date or date-time with optional fraction and 'Z' / +-HH:MM offset.
_ISO = (r"^(\d{4})-(\d{2})-(\d{2})"
        r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?)?"
        r"(Z|[+-]\d{2}:\d{2})?\z")
#: Mail style, e.g. 'Mon, 2 Apr 2007 19:18:42 GMT'.
_MAIL = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) "
         r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) "
         r"(\d{2}):(\d{2}):(\d{2}) GMT\z")
_YEAR = r"^\d{4}\z"
#: English month abbreviations in calendar order.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

_DAY_MICROS = 86_400_000_000


def as_of_literal(as_of: _dt.datetime | str | None = None) -> Column:
    """A timestamp literal for the reference time (UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int((as_of - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc))
                 / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _int(s: Column, pattern: str, idx: int) -> Column:
    return _group(s, pattern, idx).cast("int")


def parse_date_or_null(c) -> Column:
    """Parse ISO, mail-style or bare-year text to a UTC timestamp; null when
    the text is null, empty or matches none of the forms."""
    s = F.col(c) if isinstance(c, str) else c

    # ISO: build the UTC wall time from parts, then apply the offset.
    sec = F.coalesce(F.nullif(_group(s, _ISO, 6), F.lit("")), F.lit("00"))
    frac = F.coalesce(F.nullif(_group(s, _ISO, 7), F.lit("")), F.lit(".0"))
    seconds = F.concat(sec, frac).cast("decimal(16,9)")
    wall = F.try_make_timestamp(
        _int(s, _ISO, 1), _int(s, _ISO, 2), _int(s, _ISO, 3),
        F.coalesce(F.nullif(_group(s, _ISO, 4), F.lit("")), F.lit("0")).cast("int"),
        F.coalesce(F.nullif(_group(s, _ISO, 5), F.lit("")), F.lit("0")).cast("int"),
        seconds, F.lit("UTC"))
    offset = _group(s, _ISO, 8)
    off_minutes = F.when(
        (offset == "") | (offset == "Z"), F.lit(0)
    ).otherwise(
        (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
        * F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
    iso = F.timestamp_micros(F.unix_micros(wall) - off_minutes.cast("long") * 60_000_000)

    month = ((F.instr(F.lit(_MONTHS), _group(s, _MAIL, 2)) + 2) / 3).cast("int")
    mail = F.try_make_timestamp(
        _int(s, _MAIL, 3), month, _int(s, _MAIL, 1),
        _int(s, _MAIL, 4), _int(s, _MAIL, 5), _int(s, _MAIL, 6), F.lit("UTC"))

    year = F.try_make_timestamp(s.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0), F.lit("UTC"))

    return (F.when(s.rlike(_ISO), iso)
            .when(s.rlike(_MAIL), mail)
            .when(s.rlike(_YEAR) & (s != "0000"), year))


def parse_date(c, as_of=None) -> Column:
    """Parse a date text; empty or unparsable text gives the reference time."""
    return F.coalesce(parse_date_or_null(c), as_of_literal(as_of))


def days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(_DAY_MICROS)).cast("int")


def days_since(ts, as_of=None) -> Column:
    """Whole 24-hour periods from ``ts`` to the reference time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return days_between(t, as_of_literal(as_of))


def batch_id(ts) -> Column:
    """Run batch id ``batch_yyyyMMdd_HHmmss`` of a start instant, in UTC."""
    t = F.col(ts) if isinstance(ts, str) else ts
    utc = F.to_utc_timestamp(t, F.current_timezone())
    return F.concat(F.lit("batch_"), F.date_format(utc, "yyyyMMdd_HHmmss"))


def utc_year(ts) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.year(F.to_utc_timestamp(t, F.current_timezone()))


def utc_month(ts) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.month(F.to_utc_timestamp(t, F.current_timezone()))
