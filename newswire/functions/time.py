"""Day and time keys of the feed.

The feed stores days as ``yyyyMMdd`` longs and times as ``yyyyMMddHHmmss``
longs, all in UTC.  These helpers turn them into Spark dates and timestamps
without depending on the session time zone, and turn malformed keys (wrong
length, month 13, hour 24, second 60, ...) into null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(key: Column | str) -> Column:
    """``yyyyMMdd`` long -> date; null when the key is no valid date."""
    return F.try_to_date(_col(key).cast("string"), "yyyyMMdd")


def day_of_prefix(key: Column | str) -> Column:
    """Date from the first eight digits of a ``yyyyMMddHHmmss`` key."""
    return F.try_to_date(F.substring(_col(key).cast("string"), 1, 8), "yyyyMMdd")


def year_of_prefix(key: Column | str) -> Column:
    """Year (int) from the first four digits of a time key."""
    return F.substring(_col(key).cast("string"), 1, 4).try_cast("int")


def time_of(key: Column | str) -> Column:
    """``yyyyMMddHHmmss`` long -> UTC timestamp; null unless exactly 14 valid digits."""
    v = _col(key)

    def part(div: int, mod: int | None = 100) -> Column:
        p = F.floor(v / F.lit(div))
        return (p % mod if mod else p).cast("int")

    well_formed = (v >= F.lit(10**13)) & (v < F.lit(10**14)) & ((v % 100) < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp(
            part(10**10, None), part(10**8), part(10**6), part(10**4), part(100), part(1),
            F.lit("UTC"),
        ),
    )


def hour_prefix(key: Column | str) -> Column:
    """``yyyyMMddHH`` prefix of a 14-digit time key whose minutes and seconds are valid.

    Null for keys of the wrong length or with minute or second 60 and above.
    Whether the date and hour are valid is left to :func:`hour_of_prefix`, so
    grouping can run on this cheap long and parse once per group.
    """
    v = _col(key)
    ok = ((v >= F.lit(10**13)) & (v < F.lit(10**14)) & ((v % 100) < 60)
          & ((F.floor(v / F.lit(100)) % 100) < 60))
    return F.when(ok, F.floor(v / F.lit(10**4)))


def hour_of_prefix(prefix: Column | str) -> Column:
    """UTC timestamp of a ``yyyyMMddHH`` prefix; null when it is no valid date and hour."""
    v = _col(prefix)

    def part(div: int, mod: int | None = 100) -> Column:
        p = F.floor(v / F.lit(div))
        return (p % mod if mod else p).cast("int")

    return F.try_make_timestamp(part(10**6, None), part(10**4), part(100), part(1), F.lit(0), F.lit(0),
                                F.lit("UTC"))


def epoch_hour(ts: Column | str) -> Column:
    """Whole hours since the epoch (UTC) of a timestamp, as a long."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(3600))


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC clock hour."""
    return F.timestamp_seconds(epoch_hour(ts) * F.lit(3600))


def hour_of_epoch(hours: Column | str) -> Column:
    """Inverse of :func:`epoch_hour`: the timestamp at the start of that hour."""
    return F.timestamp_seconds(_col(hours) * F.lit(3600))
