"""Grouping, window and top-k operators for warehouse tables.

Windows here run over data already reduced by an aggregate (one row per key
and month, day or distinct score), or carry a group limit that Spark applies
before the shuffle. Orderings of raw rows (neighbours, moving sums, tiles, row
numbers) use positions in a range-partitioned total order instead of a window
partitioned by key, so a key holding a large share of all rows is spread over
many tasks and no operator sorts a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pressroom.session import cut_lineage


def monthly_totals(df: DataFrame, key: str, date_col: str, value: str | None = None,
                   month_col: str = "month") -> DataFrame:
    """Count and sum of ``value`` per key and ``yyyy-MM`` month (map-side partial aggregate)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs.append(F.sum(value).alias("total"))
    return (df.withColumn(month_col, F.date_format(F.col(date_col), "yyyy-MM"))
              .groupBy(key, month_col).agg(*aggs))


def with_running_sums(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                      cols: dict[str, str]) -> DataFrame:
    """Add running sums ``{new_name: source}`` over ``order`` within ``partition``.

    The frame is ROWS from the first row to the current one; the input is
    expected to be one row per ordering value (for example already aggregated).
    NULL ordering values come last, as in SQL's default ascending order.
    """
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy())
    w = w.orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    for name, src in cols.items():
        df = df.withColumn(name, F.sum(src).over(w))
    return df


def cumulative_monthly_totals(df: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    """Per key and month: count, sum, and running count and sum over the key's months."""
    monthly = monthly_totals(df, key, date_col, value)
    return with_running_sums(monthly, [key], ["month"],
                             {"running_n": "n", "running_total": "total"})


def running_sum_range(df: DataFrame, key: str, order: str, value: str,
                      out: str = "running") -> DataFrame:
    """Running sum per key with the RANGE frame, so rows with equal order share a value.

    Values are first summed per (key, order value) with a map-side partial
    aggregate; the ordered window then runs over one row per distinct order
    value of a key (for dates, bounded by the calendar, not by the rows), and
    the sums are joined back on (key, order). A key holding a large share of
    all rows therefore never sorts its raw rows in one task.
    """
    # NULL order values sort last and form one peer group, as in SQL's default ascending order
    w = (Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_value = (df.groupBy(key, order).agg(F.sum(value).alias("_s"))
                   .withColumn(out, F.sum("_s").over(w))
                   .select(F.col(key).alias("_k"), F.col(order).alias("_o"), out))
    # null-safe equality: a NULL key or order value is its own group, as in the window
    cond = F.col(key).eqNullSafe(F.col("_k")) & F.col(order).eqNullSafe(F.col("_o"))
    return df.join(per_value, cond, "left").drop("_k", "_o")


def global_positions(df: DataFrame, order: Sequence[str], out: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order over ``order`` columns.

    The order columns must identify a row (break ties with a key). Rows are
    range partitioned on the full ordering, which spreads a hot leading value
    over many tasks; each partition is sorted locally and numbered by
    ``monotonically_increasing_id``; partition sizes (one row per partition)
    give the offsets. Nothing passes through one task. NULLs sort last in
    every column, as in SQL's default ascending order.

    The numbered rows are written once to the shared checkpoint folder: range
    bounds come from a random sample, so two evaluations of the range shuffle
    may split rows differently, and the sizes, the offsets and every self-join
    on the position must all see the same split. Reading the written rows back
    also saves repeating the range shuffle for each join.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order]
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
                   .withColumn(out, F.col("_offset") + F.col("_local") + 1)
                   .drop("_pid", "_mid", "_local", "_offset"))


def tile_of(pos: Column, total: Column, n: int) -> Column:
    """NTILE bucket (1..n) of a 1-based position among ``total`` rows.

    The first ``total % n`` tiles hold one row more than the rest, as NTILE does.
    """
    q = F.floor(total / n)
    r = total % n
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((pos - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def ntile_slice(df: DataFrame, order: Sequence[str], n: int = 5, keep: int = 1) -> DataFrame:
    """Rows of tile ``keep`` when all rows, in ``order``, are split into ``n`` tiles."""
    positioned = global_positions(df, order)
    total = df.agg(F.count(F.lit(1))).scalar()
    return (positioned.filter(tile_of(F.col("pos"), total, n) == keep).drop("pos"))


def rank_within(df: DataFrame, key: str, score: str, tie: str) -> DataFrame:
    """RANK, DENSE_RANK and ROW_NUMBER of rows by descending ``score`` within ``key``.

    Ranks come from an aggregate over distinct (key, score) values. The row
    number (``tie`` orders equal scores) is the row's position in the total
    order (key, score descending, tie) less the position of the key's first
    row, so no window sorts the raw rows of one key in one task. NULL scores
    come last, as in SQL's default.
    """
    distinct = df.groupBy(key, score).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(F.col(score).desc())
    distinct = (distinct
                .withColumn("_higher", F.coalesce(
                    F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("dense_rnk", F.row_number().over(w)))
    d = distinct.select(F.col(key).alias("_k"), F.col(score).alias("_sc"), "_higher", "dense_rnk")
    pos = global_positions(df.withColumn("_neg", -F.col(score)), [key, "_neg", tie], out="_pos").drop("_neg")
    first = pos.groupBy(key).agg(F.min("_pos").alias("_first")).withColumnRenamed(key, "_fk")
    # null-safe: rows with a NULL key or score are ranked too, as by a window
    ranked = (pos.join(d, F.col(key).eqNullSafe(F.col("_k")) & F.col(score).eqNullSafe(F.col("_sc")))
                 .join(first, F.col(key).eqNullSafe(F.col("_fk")))
                 .drop("_k", "_sc", "_fk"))
    return (ranked.withColumn("rnk", (F.col("_higher") + 1).cast("int"))
                  .withColumn("dense_rnk", F.col("dense_rnk").cast("int"))
                  .withColumn("row_num", (F.col("_pos") - F.col("_first") + 1).cast("int"))
                  .drop("_higher", "_pos", "_first"))


def top_n_per_group(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (Spark plans a group limit before the sort)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans a TakeOrderedAndProject: each task keeps
    its own top k and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def with_grand_total(df: DataFrame, value: Column, name: str = "total",
                     source: DataFrame | None = None) -> DataFrame:
    """Attach a global aggregate to every row as a scalar subquery (computed once)."""
    total = (source if source is not None else df).agg(value).scalar()
    return df.withColumn(name, total)


#: Consecutive rows of a total order that one window group can hold.
BLOCK_ROWS = 100_000


def _over_neighbours(df: DataFrame, key: str, order: Sequence[str], before: int, after: int,
                     columns: Callable[[WindowSpec], dict[str, Column]]) -> DataFrame:
    """Add ``columns`` of a window that looks at most ``before`` rows back and ``after`` rows ahead within ``key``.

    Rows are numbered in the total order (key, order) and dealt out in blocks of ``BLOCK_ROWS``
    consecutive ones. Rows near the edge of a block are also carried to the next one, so a
    window per block and key sees all neighbours and a key holding a large share of all rows
    is spread over many tasks. ``order`` with ``key`` must identify a row.
    """
    pos = global_positions(df, [key, *order], out="_pos")
    size = F.lit(BLOCK_ROWS)
    carried = pos.withColumn("_block", F.explode(F.sequence(F.floor((F.col("_pos") - after) / size),
                                                            F.floor((F.col("_pos") + before) / size))))
    seen = carried.withColumns(columns(Window.partitionBy("_block", key).orderBy("_pos")))
    return seen.filter(F.col("_block") == F.floor(F.col("_pos") / size)).drop("_pos", "_block")


def with_neighbours(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                    prev_prefix: str | None = "prev_", next_prefix: str | None = None) -> DataFrame:
    """Values of ``cols`` on the previous and/or next row of the same key, in ``order``."""
    def columns(w: WindowSpec) -> dict[str, Column]:
        return {f"{prefix}{c}": beside(c).over(w) for prefix, beside in ((prev_prefix, F.lag), (next_prefix, F.lead))
                if prefix is not None for c in cols}

    return _over_neighbours(df, key, order, 1, 1, columns)


def positional_sums(df: DataFrame, key: str, order: Sequence[str], value: str, before: int = 2,
                    after: int = 2) -> DataFrame:
    """Trailing (``before`` rows and current) and leading (current and ``after`` rows) sums per key."""
    return _over_neighbours(df, key, order, before, after, lambda w: {
        "trailing": F.sum(value).over(w.rowsBetween(-before, 0)), "leading": F.sum(value).over(w.rowsBetween(0, after))})
