"""Publication-time parsing.

Three readers exist because the inputs differ:

* :func:`store_timestamp` is the store's rule for article dates: cut the
  zone and fraction off, read the wall time, fall back to ``as_of``.
* :func:`utc_timestamp` reads the same text but applies the zone offset.
* :func:`feed_timestamp` reads RSS ``pubDate`` (RFC 822) and Atom
  ``published`` (ISO 8601) values as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswatch.functions.text import unicode_trim

# year-month-dayThour:minute:second with a 4-digit year and 1-2 digit fields.
_WALL_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_WALL_FORMAT = "yyyy-M-d'T'H:m:s"

# Wall time, optional fraction, optional zone (Z, +hh:mm or -hh:mm).
_ZONED_TIME = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
    r"(\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"
)

# RFC 822 zone names and their fixed offsets (section 5.1 of the RFC), and UTC.
RFC822_ZONES = {
    "UT": "+0000",
    "GMT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}


def _parse_wall(text: Column) -> Column:
    return F.when(text.rlike(_WALL_TIME), F.try_to_timestamp(text, F.lit(_WALL_FORMAT)))


def store_timestamp(raw: Column, as_of: Column) -> tuple[Column, Column]:
    """The store's date rule: returns ``(published_at, used_fallback)``.

    Trailing ``Z`` characters are dropped, then the text before the first
    ``+`` and then before the first ``.`` is kept; what remains must be a
    valid ``yyyy-M-dTH:m:s`` wall time, which is taken as UTC without
    applying any offset.  Null, empty or any other text gives ``as_of``.
    """
    s = F.regexp_replace(raw, r"Z+\z", "")
    s = F.when(F.instr(s, "+") > 0, F.substring_index(s, "+", 1)).otherwise(s)
    s = F.when(F.instr(s, ".") > 0, F.substring_index(s, ".", 1)).otherwise(s)
    parsed = F.when(raw.isNotNull() & (raw != ""), _parse_wall(s))
    return F.coalesce(parsed, as_of), parsed.isNull()


def utc_timestamp(raw: Column, as_of: Column) -> tuple[Column, Column]:
    """Like :func:`store_timestamp` but applies the zone offset.

    Accepts a wall time with an optional fraction (truncated) and an
    optional zone ``Z``, ``+hh:mm`` or ``-hh:mm`` (none means UTC).
    """
    ok = raw.rlike(_ZONED_TIME)
    wall = _parse_wall(F.regexp_extract(raw, _ZONED_TIME, 1))
    sign = F.when(F.regexp_extract(raw, _ZONED_TIME, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.regexp_extract(raw, _ZONED_TIME, 5).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(raw, _ZONED_TIME, 6).try_cast("int"), F.lit(0))
    offset = sign * (hours * 3600 + minutes * 60)
    parsed = F.when(ok, F.timestamp_seconds(F.unix_seconds(wall) - offset))
    return F.coalesce(parsed, as_of), parsed.isNull()


def _rfc822(text: Column) -> Column:
    s = F.regexp_replace(unicode_trim(text), r"^[A-Za-z]+\s*,\s*", "")
    # Two-digit years: 00 to 49 are this century's.
    s = F.regexp_replace(s, r"^(\d+ [A-Za-z]+) ([0-4]\d) ", "$1 20$2 ")
    s = F.regexp_replace(s, r"^(\d+ [A-Za-z]+) ([5-9]\d) ", "$1 19$2 ")
    for name, offset in RFC822_ZONES.items():
        s = F.regexp_replace(s, rf"\s{name}\z", f" {offset}")
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("d MMM yyyy H:m:s Z")),
        F.try_to_timestamp(s, F.lit("d MMM yyyy H:m Z")),
    )


def feed_timestamp(text: Column) -> Column:
    """A feed entry's publication time as a UTC instant, or null.

    RFC 822 dates (a leading weekday is ignored; named zones become their
    offsets) and ISO 8601 date-times with an offset are read.
    """
    iso = F.when(
        text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}T"), F.try_to_timestamp(unicode_trim(text))
    )
    return F.coalesce(_rfc822(text), iso)


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` rendering of a UTC instant (fraction dropped)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
