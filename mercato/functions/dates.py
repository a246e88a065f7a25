"""Dates: shop-local days from epochs, ISO text dates, seasons and report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's local time is UTC+9 all year (no daylight saving).
SHOP_UTC_OFFSET_HOURS = 9


def local_date_from_epoch(seconds: Column, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Local calendar date of epoch seconds; null unless the epoch is positive."""
    days = F.floor((seconds + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int")
    return F.when(seconds > 0, F.date_from_unix_date(days))


def local_date_from_ts(ts: Column, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Local calendar date of a timestamp instant, independent of the session time zone."""
    return local_date_from_epoch(F.unix_seconds(ts), offset_hours)


def epoch_of_local_midnight(day: dt.date, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> int:
    """Epoch seconds of 00:00 local time on ``day``."""
    return (day - dt.date(1970, 1, 1)).days * 86400 - offset_hours * 3600


def iso_date_prefix(text: Column) -> Column:
    """The first ten characters as a date when they are a valid 'YYYY-MM-DD', else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def local_time_date(text: Column) -> Column:
    """Date of a real local time 'YYYY-MM-DD HH:MM[:SS]', else null.

    One pattern check, then fixed positions: the date must exist and the
    clock must read below 24:00:60.
    """
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh = F.substring(text, 12, 2).try_cast("int")
    mi = F.substring(text, 15, 2).try_cast("int")
    ss = F.when(F.length(text) == 19, F.substring(text, 18, 2).try_cast("int")).otherwise(F.lit(0))
    return F.when(text.rlike(_LOCAL_TIME) & (hh < 24) & (mi < 60) & (ss < 60), day)


# Season names and their months; winter is December, January and February of one
# calendar year.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}
# Korean season names: 봄 spring, 여름 summer, 가을 fall, 겨울 winter.
SEASON_ALIASES = {"봄": "spring", "여름": "summer", "가을": "fall", "겨울": "winter"}


def canonical_season(season: str | None) -> str | None:
    """'spring', 'summer', 'fall' or 'winter' for an English or Korean name; None otherwise."""
    if season is None:
        return None
    s = SEASON_ALIASES.get(season, season)
    return s if s in SEASON_MONTHS else None


def season_of_month(month: Column) -> Column:
    """The season name of a month number."""
    out = None
    for name, months in SEASON_MONTHS.items():
        out = (F.when if out is None else out.when)(month.isin(*months), F.lit(name))
    return out


def week_start(run_date: Column) -> Column:
    """The earlier of the Monday of ``run_date``'s week and the day before it."""
    monday = F.date_sub(run_date, F.weekday(run_date))
    return F.least(monday, F.date_sub(run_date, 1))


def yearmonth(d: Column) -> Column:
    """A date as 'YYYY-MM'."""
    return F.date_format(d, "yyyy-MM")
