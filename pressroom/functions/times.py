"""Clean mixed-format time text into UTC timestamps.

Accepted forms (surrounding white space ignored):

* ``ymd``: ``y-M-d`` or ``y/M/d``, optionally `` H:m`` or `` H:m:s``;
* ``han``: ``y年M月d日``, optionally followed by ``H:m`` or ``H:m:s``;
* ``mon``: ``MMM-d-yy H:m:s`` with an English month abbreviation in any case;
* ``iso``: ``yyyy-MM-ddTHH:mm:ssZ`` (UTC);
* ``epoch_s`` / ``epoch_ms``: 10 or 13 digits.

The first three are local times at a given offset (UTC+8 by default). A shape
regex picks the form; Spark's strict datetime parser then builds the value,
so impossible dates such as 2024-02-30 give NULL instead of rolling over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import stripped

HMS = r"(?: \d{1,2}:\d{1,2}(?::\d{1,2})?)?"
SHAPES = {
    "ymd_dash": r"^\d{4}-\d{1,2}-\d{1,2}" + HMS + "$",
    "ymd_slash": r"^\d{4}/\d{1,2}/\d{1,2}" + HMS + "$",
    "han": r"^\d{4}年\d{1,2}月\d{1,2}日(?: ?\d{1,2}:\d{1,2}(?::\d{1,2})?)?$",
    "mon": r"^[A-Za-z]{3}-\d{1,2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "iso": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$",
    "epoch_s": r"^\d{10}$",
    "epoch_ms": r"^\d{13}$",
}


def _parse(text: Column, patterns: list[str]) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])


def parse_mixed_time(raw: Column, local_tz: str = "+08:00") -> tuple[Column, Column]:
    """Return ``(timestamp, form_name)`` expressions for mixed-format time text.

    Values are parsed in the session zone, which must be UTC, and local forms
    are then shifted from ``local_tz``.
    """
    t = stripped(raw)
    han = F.regexp_replace(t, "日 ", "日")

    def local(v: Column) -> Column:
        return F.to_utc_timestamp(v, local_tz)

    forms = [
        ("ymd", t.rlike(SHAPES["ymd_dash"]), local(_parse(t, ["y-M-d H:m:s", "y-M-d H:m", "y-M-d"]))),
        ("ymd", t.rlike(SHAPES["ymd_slash"]), local(_parse(t, ["y/M/d H:m:s", "y/M/d H:m", "y/M/d"]))),
        ("han", t.rlike(SHAPES["han"]), local(_parse(han, ["y年M月d日H:m:s", "y年M月d日H:m", "y年M月d日"]))),
        ("mon", t.rlike(SHAPES["mon"]), local(_parse(t, ["MMM-d-yy H:m:s"]))),
        ("iso", t.rlike(SHAPES["iso"]), _parse(t, ["yyyy-MM-dd'T'HH:mm:ss'Z'"])),
        ("epoch_s", t.rlike(SHAPES["epoch_s"]), F.timestamp_seconds(t.try_cast("long"))),
        ("epoch_ms", t.rlike(SHAPES["epoch_ms"]), F.timestamp_millis(t.try_cast("long"))),
    ]
    ts = None
    fmt = None
    for name, cond, value in forms:
        ts = F.when(cond, value) if ts is None else ts.when(cond, value)
        fmt = F.when(cond, F.lit(name)) if fmt is None else fmt.when(cond, F.lit(name))
    return ts, F.when(ts.isNotNull(), fmt)


def utc_instant(value: dt.date) -> Column:
    """A literal timestamp; a date or a time without zone is read as UTC, whatever the machine's zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
