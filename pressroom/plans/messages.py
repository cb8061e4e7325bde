"""Message log jobs: keyword-hit decoding and totals, task status, row-notice
search and deduplication, publisher day counts, and heap metrics.

These are the batch views of the stream jobs in ``pressroom.streaming``: the
same decoding and the same aggregates over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.times import parse_mixed_time
from pressroom.operators import joins as J
from pressroom.sources import messages as M
from pressroom.sources.tables import read_table, word_list


def _bus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bus_messages")


def decode_keyword_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid keyword-hit messages decoded with an explicit schema."""
    return M.valid_keyword_hits(_bus(spark, base))


KEYWORD_HITS_CTE = """
kh AS (SELECT "partition", "offset", kafka_ts, CAST(value AS JSON) AS j FROM bus_messages
       WHERE topic = 'keyword-hits' AND json_valid(value) AND json_type(value) = 'OBJECT'),
v AS (SELECT "partition", "offset", kafka_ts,
             json_extract_string(j, '$.thematicId') AS theme, json_extract_string(j, '$.rowkey') AS row_key,
             try_strptime(json_extract_string(j, '$.taskTime'), '%Y-%m-%d %H:%M:%S') AS task_time,
             CAST(json_extract(j, '$.keywords') AS VARCHAR[][]) AS keywords,
             json_extract_string(j, '$.state') AS state, json_extract_string(j, '$.taskTime') AS tt
      FROM kh),
valid AS (SELECT * FROM v WHERE trim(coalesce(theme, '')) <> '' AND trim(coalesce(state, '')) <> ''
          AND regexp_full_match(coalesce(tt, ''), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND task_time IS NOT NULL)
"""

DECODE_KEYWORD_MESSAGES_SQL = f"""
WITH {KEYWORD_HITS_CTE}
SELECT "partition", "offset", kafka_ts, theme, row_key, task_time, keywords, state FROM valid
"""


def keyword_totals(hits: DataFrame) -> DataFrame:
    """Occurrences of each keyword per theme and task time (null inner arrays add nothing)."""
    words = hits.select("theme", "task_time",
                        F.explode(F.flatten(F.filter("keywords", lambda a: a.isNotNull()))).alias("word"))
    return words.groupBy("theme", "task_time", "word").agg(F.count(F.lit(1)).alias("n"))


def stream_keyword_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final keyword totals per theme and task time over the whole topic."""
    return keyword_totals(M.valid_keyword_hits(_bus(spark, base)))


STREAM_KEYWORD_TOTALS_SQL = f"""
WITH {KEYWORD_HITS_CTE},
w AS (SELECT theme, task_time, unnest(flatten(list_filter(keywords, lambda a: a IS NOT NULL))) AS word FROM valid
      WHERE keywords IS NOT NULL)
SELECT theme, task_time, word, count(*) AS n FROM w GROUP BY ALL
"""


def task_status(hits: DataFrame) -> DataFrame:
    """Latest state per (theme, task time) with first and last message times."""
    order = F.struct("kafka_ts", "partition", "offset")
    return hits.groupBy("theme", "task_time").agg(
        F.max_by("state", order).alias("state"), F.min("kafka_ts").alias("created_at"),
        F.max("kafka_ts").alias("updated_at"), F.count(F.lit(1)).alias("n_messages"))


def stream_task_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest state of every keyword task over the whole topic."""
    return task_status(M.valid_keyword_hits(_bus(spark, base)))


STREAM_TASK_STATUS_SQL = f"""
WITH {KEYWORD_HITS_CTE}
SELECT theme, task_time, arg_max(state, (kafka_ts, "partition", "offset")) AS state,
       min(kafka_ts) AS created_at, max(kafka_ts) AS updated_at, count(*) AS n_messages
FROM valid GROUP BY theme, task_time
"""

NOTICES_CTE = """
rn AS (SELECT "partition", "offset", kafka_ts, CAST(value AS JSON) AS j FROM bus_messages
       WHERE topic = 'row-notices' AND json_valid(value) AND json_type(value) = 'OBJECT'),
n AS (SELECT "partition", "offset", kafka_ts, json_extract_string(j, '$.infoRowkey') AS row_key,
             trim(json_extract_string(j, '$.infoTableName')) AS table_name,
             make_timestamp(TRY_CAST(json_extract_string(j, '$.sentAt') AS BIGINT) * 1000) AS sent_at
      FROM rn)
"""


def search_notices(spark: SparkSession, base: str, table: str = "NEWS_INFO") -> DataFrame:
    """Row notices whose trimmed table name equals ``table``, across all offsets."""
    n = M.row_notices(_bus(spark, base))
    return n.filter(F.col("table_name") == table).select("partition", "offset", "row_key", "table_name", "sent_at")


def write_notice_text(notices: DataFrame, out_dir: str) -> None:
    """Write notices as JSON text lines."""
    notices.select(F.to_json(F.struct(*notices.columns)).alias("value")).write.mode("overwrite").text(out_dir)


SEARCH_NOTICES_SQL = f"""
WITH {NOTICES_CTE}
SELECT "partition", "offset", row_key, table_name, sent_at FROM n WHERE table_name = 'NEWS_INFO'
"""

DEDUP_TABLES = ["NEWS_INFO", "VIDEO_INFO", "ACCOUNT_INFO"]
HORIZON_MS = 24 * 3600 * 1000


def dedup_candidates(messages: DataFrame) -> DataFrame:
    n = M.row_notices(messages)
    return n.filter(F.col("row_key").isNotNull() & F.col("sent_at").isNotNull() &
                    F.col("table_name").isin(DEDUP_TABLES))


def first_within_horizon(notices: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Notices whose row key had no notice (passed or not) in the ``horizon_ms`` before them.

    Ordering is event time, then partition, then offset; only the previous
    notice of the same key needs to be compared, since it is the latest
    earlier one. The previous notice is found by position in the total order,
    so a key notified very many times does not land in one task.
    """
    from pressroom.operators.analytics import with_neighbours
    n = with_neighbours(notices, "row_key", ["sent_at", "partition", "offset"], ["sent_at"])
    gap_ms = (F.unix_micros("sent_at") - F.unix_micros("prev_sent_at")) / 1000
    return (n.withColumn("_gap", gap_ms)
             .filter(F.col("_gap").isNull() | (F.col("_gap") >= horizon_ms))
             .drop("_gap", "prev_sent_at"))


def stream_notice_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Row notices passed on only when their key was not notified in the previous 24 hours."""
    n = dedup_candidates(_bus(spark, base))
    return first_within_horizon(n).select("partition", "offset", "row_key", "table_name", "sent_at")


STREAM_NOTICE_DEDUP_SQL = f"""
WITH {NOTICES_CTE},
c AS (SELECT * FROM n WHERE row_key IS NOT NULL AND sent_at IS NOT NULL
      AND table_name IN ('NEWS_INFO', 'VIDEO_INFO', 'ACCOUNT_INFO')),
l AS (SELECT *, lag(sent_at) OVER (PARTITION BY row_key ORDER BY sent_at, "partition", "offset") AS prev FROM c)
SELECT "partition", "offset", row_key, table_name, sent_at FROM l
WHERE prev IS NULL OR sent_at - prev >= INTERVAL 24 HOUR
"""


def stream_notice_dedup_approx(spark: SparkSession, base: str, capacity: int = 100_000_000,
                               fp_rate: float = 0.001) -> DataFrame:
    """Row-notice dedup with a fixed-size time filter: a subset of the exact result."""
    from pressroom.operators.dedup import approx_first_within_horizon
    n = dedup_candidates(_bus(spark, base)).select("partition", "offset", "row_key", "table_name", "sent_at")
    return approx_first_within_horizon(n, "row_key", "sent_at", ["partition", "offset"], HORIZON_MS,
                                       capacity, fp_rate)


def publisher_daily_counts(passed: DataFrame, articles: DataFrame, registered: DataFrame) -> DataFrame:
    """Distinct notified posts per registered publisher and UTC+8 publish day.

    Notices are joined to the article store on the row key; the registry is
    a list of names, joined by a broadcast semi-join once its size is checked.
    """
    ts, _ = parse_mixed_time(F.col("pub_time"))
    a = articles.select("row_key", "publisher", ts.alias("publish_ts"))
    reg = registered.select(F.col("entry").alias("publisher")).distinct()
    j = (passed.select("row_key").join(a, "row_key")
               .join(J.broadcast_if_small(reg), "publisher", "left_semi")
               .filter(F.col("publish_ts").isNotNull())
               .withColumn("day", F.to_date(F.from_utc_timestamp("publish_ts", "+08:00"))))
    return (j.groupBy("publisher", "day").agg(F.count_distinct("row_key").alias("n_posts"))
             .select("publisher", F.date_format("day", "yyyy-MM").alias("month"), "day", "n_posts"))


def stream_publisher_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Notified posts per registered publisher, month and day, over the whole notice topic."""
    passed = stream_notice_dedup(spark, base)
    articles = read_table(spark, base, "articles")
    reg = read_table(spark, base, "word_lists").filter(F.col("list_name") == "registered")
    return publisher_daily_counts(passed, articles, reg)


def stream_heap_samples(spark: SparkSession, base: str) -> DataFrame:
    """Heap-usage samples from the metric log topic."""
    return M.heap_samples(_bus(spark, base)).drop("kafka_ts")


HEAP_CTE = """
ml AS (SELECT "partition", "offset", CAST(value AS JSON) AS j FROM bus_messages
       WHERE topic = 'metric-logs' AND json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (SELECT "partition", "offset", regexp_extract(json_extract_string(j, '$.source'), '([^/]*)$', 1) AS fname,
             json_extract_string(j, '$.message') AS msg, json_extract_string(j, '$.fields') AS fields FROM ml),
hs AS (SELECT "partition", "offset",
              regexp_extract(fname, '^(application_[^.]*)\\.(driver|[0-9]+)\\.jvm\\.heap\\.used\\.csv$', 1) AS app,
              regexp_extract(fname, '^(application_[^.]*)\\.(driver|[0-9]+)\\.jvm\\.heap\\.used\\.csv$', 2) AS role,
              json_extract_string(fields, '$.log_host') AS host,
              make_timestamp(CAST(split_part(msg, ',', 1) AS BIGINT) * 1000000) AS sample_ts,
              CAST(split_part(msg, ',', 2) AS DOUBLE) / 1048576.0 AS heap_mib
       FROM f WHERE regexp_full_match(fname, '(application_[^.]*)\\.(driver|[0-9]+)\\.jvm\\.heap\\.used\\.csv')
         AND regexp_full_match(coalesce(msg, ''), '[0-9]+,[0-9]+'))
"""

STREAM_HEAP_SAMPLES_SQL = f"WITH {HEAP_CTE} SELECT * FROM hs"


def heap_window_sums(samples: DataFrame, size: str = "20 seconds") -> DataFrame:
    """Heap MiB per tumbling window, application, role and host."""
    w = F.window("sample_ts", size)
    return (samples.groupBy(w.alias("w"), "app", "role", "host")
                   .agg(F.sum("heap_mib").alias("sum_mib"), F.count(F.lit(1)).alias("n_samples"))
                   .select(F.col("w.start").alias("window_start"), "app", "role", "host", "sum_mib", "n_samples"))


def stream_heap_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Final heap sums per 20-second window over the whole metric topic, however late samples arrive."""
    return heap_window_sums(M.heap_samples(_bus(spark, base)))


STREAM_HEAP_WINDOW_SUMS_SQL = f"""
WITH {HEAP_CTE}
SELECT make_timestamp((epoch(sample_ts)::BIGINT // 20) * 20 * 1000000) AS window_start, app, role, host,
       sum(heap_mib) AS sum_mib, count(*) AS n_samples
FROM hs GROUP BY ALL
"""
