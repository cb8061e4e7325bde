"""Slowly changing (type 2) history and period reports for warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.times import utc_instant
from pressroom.sources.catalog import merge_by_bucket

OPEN_END = dt.date(9999, 12, 31)


def scd2_merge(history: DataFrame, changes: DataFrame, key: str, change_day: dt.date,
               attrs: list[str]) -> DataFrame:
    """Merge one day of changes into a type 2 history.

    ``history`` has ``key``, ``attrs``, ``valid_from`` and ``valid_to`` (inclusive
    dates, open rows end on 9999-12-31); ``changes`` has ``key`` and ``attrs``. A
    change whose key already has an open row starting on ``change_day`` is
    skipped, so re-applying a day is a no-op. Matched open rows close on the day
    before the change; each kept change becomes an open row from ``change_day``.
    Two equi-joins on the key; no window and no per-key collection.
    """
    day = F.lit(change_day).cast("date")
    open_rows = history.filter(F.col("valid_to") == F.lit(OPEN_END))
    already = open_rows.filter(F.col("valid_from") == day).select(key)
    kept = changes.join(already, key, "left_anti")
    kept_keys = kept.select(key).distinct().withColumn("_changed", F.lit(True))
    closed = (history.join(kept_keys, key, "left")
                     .withColumn("valid_to",
                                 F.when(F.col("_changed") & (F.col("valid_to") == F.lit(OPEN_END)),
                                        F.date_sub(day, 1)).otherwise(F.col("valid_to")))
                     .drop("_changed"))
    appended = (kept.select(key, *attrs)
                    .withColumn("valid_from", day)
                    .withColumn("valid_to", F.lit(OPEN_END)))
    return closed.select(key, *attrs, "valid_from", "valid_to").unionByName(appended)


def merge_into_history(table: str, changes: DataFrame, key: str, change_day: dt.date, attrs: list[str]) -> list[int]:
    """Write one day of changes into a bucketed history table; buckets without changes stay as they are."""
    return merge_by_bucket(table, changes, key, lambda history, new: scd2_merge(history, new, key, change_day, attrs))


def period_bounds(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Half-open reporting periods relative to ``as_of``: (name, start, end)."""
    week_start = as_of - dt.timedelta(days=as_of.weekday())
    month_start = as_of.replace(day=1)
    prev_month_start = (month_start - dt.timedelta(days=1)).replace(day=1)
    return [
        ("today", as_of, as_of + dt.timedelta(days=1)),
        ("yesterday", as_of - dt.timedelta(days=1), as_of),
        ("three_days", as_of - dt.timedelta(days=3), as_of),
        ("last_week", week_start - dt.timedelta(days=7), week_start),
        ("last_month", prev_month_start, month_start),
        ("last_year", dt.date(as_of.year - 1, 1, 1), dt.date(as_of.year, 1, 1)),
    ]


def period_totals(df: DataFrame, ts_col: str, as_of: dt.date) -> DataFrame:
    """Row counts per standard reporting period, in one scan with conditional counts.

    The scan is restricted to the union of all periods, so the time filter
    reaches the Parquet reader.
    """
    periods = period_bounds(as_of)
    lo = min(p[1] for p in periods)
    hi = max(p[2] for p in periods)
    day = F.to_date(F.col(ts_col))
    scoped = df.filter((F.col(ts_col) >= utc_instant(lo)) &
                       (F.col(ts_col) < utc_instant(hi)))
    counts = scoped.agg(*[F.count_if((day >= F.lit(s)) & (day < F.lit(e))).alias(name)
                          for name, s, e in periods])
    stack = ", ".join(f"'{name}', date'{s}', date'{e}', `{name}`" for name, s, e in periods)
    return counts.selectExpr(f"stack({len(periods)}, {stack}) as (period, start_day, end_day, n)")


def year_on_year(df: DataFrame, key: str, value: str, date_col: str,
                 start: dt.date, end: dt.date) -> DataFrame:
    """Sums over the open range (start, end) and the same range a year earlier, and growth in percent.

    Every key of ``df`` appears, with 0 for empty ranges; growth is 0 when the
    earlier sum is 0.
    """
    prev_start, prev_end = start.replace(year=start.year - 1), end.replace(year=end.year - 1)
    c = F.col(date_col)
    in_cur = (c > utc_instant(start)) & (c < utc_instant(end))
    in_prev = (c > utc_instant(prev_start)) & (c < utc_instant(prev_end))
    # one aggregate over all rows keeps every key (NULL included) without a second scan and join
    out = (df.groupBy(key)
             .agg(F.coalesce(F.sum(F.when(in_cur, F.col(value))), F.lit(0.0)).alias("current"),
                  F.coalesce(F.sum(F.when(in_prev, F.col(value))), F.lit(0.0)).alias("previous")))
    return out.withColumn("growth", F.when(F.col("previous") == 0, F.lit(0.0))
                          .otherwise((F.col("current") - F.col("previous")) / F.col("previous") * 100))
