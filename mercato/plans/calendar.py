"""The daily run's calendar, derived from the landed data rather than the clock.

The daily job runs the morning after the day it reports on. Without an explicit
date, the report day is the latest day of the account ad results, a small table
with one row per fetched day, so reruns over the same landed data give the same
output and a single order with a wrong date moves no report. Only a shop without
ad results goes by its orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.functions.dates import local_date_from_epoch
from mercato.operators import ads as aops
from mercato.operators import shop_orders as so

RUN_HOUR = "09:00"


def report_day(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The day the daily run reports on: the latest in the account ad results, or else of the paid shop orders."""
    ads_day = aops.scan_insights(sources.read_ad_account_insights(spark, data_dir), None).agg(
        F.max("date")).first()[0]
    if ads_day is not None:
        return ads_day
    current = so.current_orders(sources.read_order_pages(spark, data_dir))
    return current.where(F.col("payment_amount") > 0).agg(F.max(local_date_from_epoch(F.col("order_time")))).first()[0]


def run_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The day the daily run happens: the morning after the report day."""
    day = report_day(spark, data_dir)
    return day + dt.timedelta(days=1) if day is not None else None


def run_time_text(spark: SparkSession, data_dir: str) -> str:
    """Local run time as 'YYYY-MM-DD HH:MM'."""
    run = run_date(spark, data_dir) or dt.date(1970, 1, 2)
    return f"{run:%Y-%m-%d} {RUN_HOUR}"
