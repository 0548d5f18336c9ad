"""ISO-8601 event times, independent of the session time zone."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, time with optional fraction, then an optional
# 'Z' or +hh:mm / -hh:mm offset; no offset means UTC.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def iso_epoch_seconds(text: Column) -> Column:
    """Epoch seconds (UTC) of ISO-8601 text, rounded to the nearest second with halves up.

    Null when the text is null, does not match the pattern, or names an impossible date.  One
    pattern test validates the text; the fields then sit at fixed positions (date and time in the
    first 19 characters, an optional fraction after a '.', an optional zone at the end).
    """
    def digits(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    base = F.try_make_timestamp(digits(1, 4), digits(6, 2), digits(9, 2), digits(12, 2), digits(15, 2),
                                F.substring(text, 18, 2).cast("decimal(2,0)"), F.lit("UTC"))
    tail = F.substring(text, -6, 6)
    has_offset = (F.length(text) >= 25) & F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":")
    offset = F.when(has_offset, F.when(F.substring(tail, 1, 1) == "-", -1).otherwise(1)
                    * (F.substring(tail, 2, 2).cast("int") * 3600 + F.substring(tail, 5, 2).cast("int") * 60)
                    ).otherwise(F.lit(0))
    round_up = F.when((F.substring(text, 20, 1) == ".") & (F.substring(text, 21, 1) >= F.lit("5")), 1).otherwise(0)
    seconds = F.unix_seconds(base) - offset + round_up
    return F.when(text.rlike(ISO_PATTERN), seconds)


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text as a whole-second timestamp; see iso_epoch_seconds."""
    return F.timestamp_seconds(iso_epoch_seconds(text))


def resolve_now(now: _dt.datetime | None = None) -> _dt.datetime:
    """The ingest clock: a timezone-aware UTC time in whole seconds.

    Jobs take `now` as a parameter so that a rerun over the same input gives the same rows; when it
    is not given, the current time is read once on the driver and used for the whole job.
    """
    if now is None:
        now = _dt.datetime.now(_dt.timezone.utc)
    elif now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).replace(microsecond=0)


def now_epoch(now: _dt.datetime) -> int:
    return int(resolve_now(now).timestamp())


def now_iso(now: _dt.datetime) -> str:
    """ISO-8601 text with an explicit offset, the form a defaulted message time takes."""
    return resolve_now(now).isoformat()
