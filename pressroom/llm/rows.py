"""Keep all columns of a table through joins, whatever their names, and sample its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def pack(df: DataFrame) -> DataFrame:
    """All columns as one column ``row``, so that no other name can clash with them."""
    return df.select(F.struct(*map(named, df.columns)).alias("row"))


def unpack(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of ``row`` again, those in ``changed`` with new values, new ones last."""
    kept = [changed.get(c, F.col("row")[c]).alias(c) for c in columns]
    return packed.select(*kept, *(v.alias(c) for c, v in changed.items() if c not in columns))


def in_share(hashed: Column, wanted: int, total: int) -> Column:
    """Whether a row is in a sample of about ``wanted`` of ``total`` rows, by a 64-bit hash; also for very small shares."""
    if wanted >= total:
        return F.lit(True)
    return hashed < F.lit((wanted << 64) // total - (1 << 63))
