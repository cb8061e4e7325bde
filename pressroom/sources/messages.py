"""Decoding of the message log (topic, partition, offset, key, JSON value) and of
client event log lines.

Values are parsed with explicit schemas by ``from_json``; a value is
unparseable when it is not one JSON object (blank, truncated, an array or a
scalar), which the parser reports through a corrupt-record column. The same
functions run on a batch read of the log or on a streaming read, so stream
jobs and their batch checks share one decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressroom.functions.text import stripped

CORRUPT = "_corrupt"

KEYWORD_HIT_SCHEMA = T.StructType([
    T.StructField("thematicId", T.StringType()),
    T.StructField("rowkey", T.StringType()),
    T.StructField("taskTime", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("state", T.StringType()),
])

ROW_NOTICE_SCHEMA = T.StructType([
    T.StructField("infoRowkey", T.StringType()),
    T.StructField("infoTableName", T.StringType()),
    T.StructField("sentAt", T.StringType()),
])

METRIC_LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("fields", T.StringType()),
    T.StructField("@timestamp", T.StringType()),
])

APP_EVENT_SCHEMA = T.StructType([
    T.StructField("en", T.StringType()),
    T.StructField("ets", T.StructType([T.StructField("kv", T.StringType()),
                                       T.StructField("type", T.StringType())])),
])

APP_LOG_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("sid", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("en", T.ArrayType(APP_EVENT_SCHEMA)),
])


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON object text; NULL when the text is not one JSON object.

    Single-quoted JSON is accepted (the reader's default).
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(text, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    ok = parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
    return F.when(ok, parsed.dropFields(CORRUPT))


def decode_topic(messages: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    """Messages of one topic with their value parsed into ``msg``; unparseable values dropped."""
    return (messages.filter(F.col("topic") == topic)
                    .withColumn("msg", parse_object(F.col("value"), schema))
                    .filter(F.col("msg").isNotNull()))


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (stripped(c) != "")


def valid_keyword_hits(messages: DataFrame) -> DataFrame:
    """Keyword-hit messages with theme, task time and state present and the time well formed.

    Columns: partition, offset, kafka_ts, theme, row_key, task_time, keywords, state.
    A message delivered twice at two offsets gives two rows.
    """
    d = decode_topic(messages, "keyword-hits", KEYWORD_HIT_SCHEMA)
    task_time = F.try_to_timestamp(F.col("msg.taskTime"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return (d.filter(not_blank(F.col("msg.thematicId")) & not_blank(F.col("msg.state")) &
                     not_blank(F.col("msg.taskTime")) & F.col("msg.taskTime").rlike(
                         r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
             .select("partition", "offset", "kafka_ts",
                     F.col("msg.thematicId").alias("theme"), F.col("msg.rowkey").alias("row_key"),
                     task_time.alias("task_time"), F.col("msg.keywords").alias("keywords"),
                     F.col("msg.state").alias("state"))
             .filter(F.col("task_time").isNotNull()))


def row_notices(messages: DataFrame) -> DataFrame:
    """Parsed row notices: partition, offset, kafka_ts, row_key, table_name (trimmed), sent_at."""
    d = decode_topic(messages, "row-notices", ROW_NOTICE_SCHEMA)
    sent = F.when(F.col("msg.sentAt").rlike(r"^-?\d+$"), F.col("msg.sentAt").try_cast("long"))
    return d.select("partition", "offset", "kafka_ts",
                    F.col("msg.infoRowkey").alias("row_key"),
                    stripped(F.col("msg.infoTableName")).alias("table_name"),
                    F.timestamp_millis(sent).alias("sent_at"))


HEAP_FILE = r"^(application_[^.]*)\.(driver|[0-9]+)\.jvm\.heap\.used\.csv$"


def heap_samples(messages: DataFrame) -> DataFrame:
    """Heap-usage samples of application drivers and executors from metric log envelopes.

    Keeps files named ``<app>.<role>.jvm.heap.used.csv`` and messages of two
    all-digit fields (headers such as ``t,value`` are dropped).
    """
    d = decode_topic(messages, "metric-logs", METRIC_LOG_SCHEMA)
    file_name = F.regexp_extract(F.col("msg.source"), r"([^/]*)$", 1)
    msg = F.col("msg.message")
    keep = file_name.rlike(HEAP_FILE) & msg.rlike(r"^[0-9]+,[0-9]+$")
    return (d.filter(keep)
             .select("partition", "offset", "kafka_ts",
                     F.regexp_extract(file_name, HEAP_FILE, 1).alias("app"),
                     F.regexp_extract(file_name, HEAP_FILE, 2).alias("role"),
                     F.get_json_object(F.col("msg.fields"), "$.log_host").alias("host"),
                     F.timestamp_seconds(F.split(msg, ",").getItem(0).try_cast("long")).alias("sample_ts"),
                     (F.split(msg, ",").getItem(1).try_cast("double") / F.lit(1048576.0)).alias("heap_mib")))


def parse_app_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Client log lines parsed into ``name, sid, ts_ms, date_str, day, events`` (unparseable lines dropped)."""
    p = logs.select(parse_object(F.col(line), APP_LOG_SCHEMA).alias("j")).filter(F.col("j").isNotNull())
    ts = F.col("j.ts")
    return p.select(
        F.col("j.name").alias("name"), F.col("j.sid").alias("sid"),
        F.when(ts.rlike(r"^-?[0-9]+$"), ts.try_cast("long")).alias("ts_ms"),
        F.try_to_date(F.col("j.date"), "yyyy-MM-dd").alias("day"),
        F.col("j.en").alias("events"))
