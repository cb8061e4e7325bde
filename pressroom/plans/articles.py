"""Jobs over stored articles: counts by publisher and month, fingerprints, region
codes, URL parts, publish-time cleaning, keyword screening and rule tagging.

Each job takes the session and the folder holding the tables; the SQL
constants state the same results over the tables in plain SQL.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.times import utc_instant

from pressroom.functions import text as TX
from pressroom.functions.times import parse_mixed_time
from pressroom.operators import analytics as A
from pressroom.operators import dedup as D
from pressroom.operators import joins as J
from pressroom.operators import keyed as K
from pressroom.operators import rules as R
from pressroom.session import cut_lineage
from pressroom.sources import feeds as FD
from pressroom.sources.catalog import append_rows
from pressroom.sources.tables import read_table, word_list

LOG = logging.getLogger(__name__)


def _articles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "articles")


# ---------------------------------------------------------------- counts

def token_match_count(spark: SparkSession, base: str, word: str = "rain") -> DataFrame:
    """Occurrences of ``word`` among the single-space tokens of each publisher's articles."""
    a = _articles(spark, base).select("publisher", "content")
    k = F.coalesce(F.size(F.filter(F.split("content", " "), lambda t: t == F.lit(word))), F.lit(0))
    return a.groupBy("publisher").agg(F.sum(k).cast("long").alias("n_matches"))


TOKEN_MATCH_COUNT_SQL = """
SELECT publisher,
       CAST(coalesce(sum(coalesce(len(list_filter(string_split(content, ' '), lambda t: t = 'rain')), 0)), 0) AS BIGINT) AS n_matches
FROM articles GROUP BY publisher
"""

KINDS = ["microblog", "news", "article", "forum"]


def kind_counts_by_publisher(spark: SparkSession, base: str) -> DataFrame:
    """Articles per kind for each publisher in one row, with the distinct kinds listed."""
    a = _articles(spark, base).select("publisher", "kind")
    return a.groupBy("publisher").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        F.count(F.lit(1)).alias("n_total"),
        F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds"))


KIND_COUNTS_BY_PUBLISHER_SQL = """
SELECT publisher,
       count(*) FILTER (WHERE kind = 'microblog') AS n_microblog,
       count(*) FILTER (WHERE kind = 'news') AS n_news,
       count(*) FILTER (WHERE kind = 'article') AS n_article,
       count(*) FILTER (WHERE kind = 'forum') AS n_forum,
       count(*) AS n_total,
       array_to_string(list_sort(list_distinct(list(kind))), ',') AS kinds
FROM articles GROUP BY publisher
"""


def publisher_share(spark: SparkSession, base: str) -> DataFrame:
    """Each publisher's article count, the grand total and the share."""
    a = _articles(spark, base).select("publisher")
    counts = a.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    total = a.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("total", total).withColumn("share", F.col("n") / F.col("total"))


PUBLISHER_SHARE_SQL = """
SELECT publisher, count(*) AS n, (SELECT count(*) FROM articles) AS total,
       count(*) / (SELECT count(*) FROM articles) AS share
FROM articles GROUP BY publisher
"""


def cumulative_monthly_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles fetched per UTC month and the running total over months."""
    a = _articles(spark, base).select(F.date_format("fetch_time", "yyyy-MM").alias("month"))
    monthly = a.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return A.with_running_sums(monthly, [], ["month"], {"running": "n"})


CUMULATIVE_MONTHLY_ARTICLES_SQL = """
WITH m AS (SELECT strftime(timezone('UTC', fetch_time), '%Y-%m') AS month, count(*) AS n
           FROM articles GROUP BY 1)
SELECT month, n, CAST(sum(n) OVER (ORDER BY month) AS BIGINT) AS running FROM m
"""


# ---------------------------------------------------------------- per-row derivations

def fingerprint_rows(spark: SparkSession, base: str) -> DataFrame:
    """MD5 digests of several widths, checked against the stored fingerprint."""
    a = _articles(spark, base).select("row_key", "content", "content_md5").filter(F.col("content").isNotNull())
    s = TX.md5_slices(F.col("content"))
    return a.select("row_key", *[v.alias(k) for k, v in s.items()],
                    F.coalesce(s["md5"] == F.lower("content_md5"), F.lit(False)).alias("matches_stored"))


FINGERPRINT_ROWS_SQL = """
SELECT row_key, md5(content) AS md5,
       upper(substr(md5(content), 5, 8)) AS md5_8,
       upper(substr(md5(content), 9, 16)) AS md5_16,
       upper(substr(md5(content), 6, 24)) AS md5_24,
       coalesce(md5(content) = lower(content_md5), false) AS matches_stored
FROM articles WHERE content IS NOT NULL
"""


def attach_region_codes(spark: SparkSession, base: str) -> DataFrame:
    """Region code from the exact region name or abbreviation, else ``Undisclosed``.

    The alias table holds one name and one abbreviation per region; it is
    broadcast after its row count is checked.
    """
    a = _articles(spark, base).select("row_key", "region_name")
    ra = read_table(spark, base, "region_aliases")
    aliases = (ra.select(F.col("name").alias("region_name"), "region_code")
                 .unionByName(ra.select(F.col("abbr").alias("region_name"), "region_code"))
                 .groupBy("region_name").agg(F.min("region_code").alias("region_code")))
    return (a.join(J.broadcast_if_small(aliases), "region_name", "left")
             .select("row_key", "region_name",
                     F.coalesce("region_code", F.lit("Undisclosed")).alias("region_code")))


ATTACH_REGION_CODES_SQL = """
WITH al AS (
  SELECT alias, min(region_code) AS region_code FROM (
    SELECT name AS alias, region_code FROM region_aliases
    UNION ALL SELECT abbr AS alias, region_code FROM region_aliases) GROUP BY alias)
SELECT a.row_key, a.region_name, coalesce(al.region_code, 'Undisclosed') AS region_code
FROM articles a LEFT JOIN al ON a.region_name = al.alias
"""

URL_HEAD = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)"


def url_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Scheme, host, parent domain, address without query and last path segment of article URLs."""
    a = _articles(spark, base).select("row_key", "url").filter(F.col("url").isNotNull())
    u = F.col("url")
    has_head = u.rlike(URL_HEAD)
    host = F.lower(F.regexp_extract(u, URL_HEAD, 2))
    parent = F.when(F.size(F.split(host, r"\.")) > 2, F.regexp_replace(host, r"^[^.]*\.", "")).otherwise(host)
    path = F.regexp_extract(u, URL_HEAD + r"([^?#]*)", 3)
    derived = {
        "scheme": F.lower(F.regexp_extract(u, URL_HEAD, 1)),
        "host": host,
        "parent_domain": parent,
        "base_url": F.regexp_extract(u, r"^[^?#]*", 0),
        "last_segment": F.substring_index(path, "/", -1),
    }
    return a.select("row_key", "url", *[F.when(has_head, v).alias(k) for k, v in derived.items()])


URL_BREAKDOWN_SQL = r"""
WITH u AS (SELECT row_key, url, regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)') AS ok,
                  lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)', 2)) AS host
           FROM articles WHERE url IS NOT NULL)
SELECT row_key, url,
  CASE WHEN ok THEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) END AS scheme,
  CASE WHEN ok THEN host END AS host,
  CASE WHEN ok THEN (CASE WHEN len(string_split(host, '.')) > 2 THEN regexp_replace(host, '^[^.]*\.', '') ELSE host END) END AS parent_domain,
  CASE WHEN ok THEN regexp_extract(url, '^[^?#]*', 0) END AS base_url,
  CASE WHEN ok THEN regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+([^?#]*)', 1), '[^/]*$', 0) END AS last_segment
FROM u
"""


def normalize_publish_times(spark: SparkSession, base: str) -> DataFrame:
    """Publish-time text of every article cleaned into one UTC instant and the form it had."""
    a = _articles(spark, base).select("row_key", "pub_time")
    ts, fmt = parse_mixed_time(F.col("pub_time"))
    return a.select("row_key", "pub_time", ts.alias("publish_ts"), fmt.alias("fmt"))


def profile_characters(spark: SparkSession, base: str) -> DataFrame:
    """All-Han tokens of each article and whether it contains emoji."""
    a = _articles(spark, base).select("row_key", "content").filter(F.col("content").isNotNull())
    c = F.col("content")
    return a.select("row_key", TX.han_tokens(c).alias("han_tokens"), TX.has_emoji(c).alias("has_emoji"))


# ---------------------------------------------------------------- top-k reports

def top_prefixes(spark: SparkSession, base: str, n: int = 20, k: int = 100) -> DataFrame:
    """The ``k`` most frequent opening ``n`` characters of article texts."""
    a = _articles(spark, base).select("content").filter(F.char_length("content") >= n)
    counts = a.groupBy(F.substring("content", 1, n).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    return A.top_k(counts, [F.col("n").desc(), F.col("prefix")], k).select("rank", "prefix", "n")


TOP_PREFIXES_SQL = """
WITH c AS (SELECT substr(content, 1, 20) AS prefix, count(*) AS n FROM articles
           WHERE length(content) >= 20 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, prefix COLLATE "C") AS INT) AS rank, prefix, n
FROM c ORDER BY n DESC, prefix LIMIT 100
"""


def top_words(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent single-space-separated words across all article texts."""
    a = _articles(spark, base).select(F.explode(TX.space_tokens(F.col("content"))).alias("word"))
    counts = a.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return A.top_k(counts, [F.col("n").desc(), F.col("word")], k).select("rank", "word", "n")


TOP_WORDS_SQL = """
WITH w AS (SELECT unnest(string_split(content, ' ')) AS word FROM articles WHERE content IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "C") AS INT) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 3
"""


# ---------------------------------------------------------------- keyword lists

def _terms(spark: SparkSession, base: str, name: str) -> list[str]:
    return R.ordered_terms(word_list(spark, base, name))


def screen_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Articles mentioning a topic word and no blocked word."""
    topic, block = _terms(spark, base, "topic"), _terms(spark, base, "block")
    a = _articles(spark, base).select("row_key", "kind", "publisher", "content")
    return (R.with_hits(a, "content", topics=topic, blocked=block)
             .filter((F.size("topics") > 0) & (F.size("blocked") == 0))
             .select("row_key", "kind", "publisher", F.get("topics", 0).alias("first_topic"),
                     F.size(F.array_distinct("topics")).alias("n_topics")))


def write_screened(df: DataFrame, out_dir: str) -> None:
    """Write screened articles as tab-separated text files."""
    (df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]))
       .write.mode("overwrite").text(out_dir))


def _list_cte(name: str) -> str:
    return (f"(SELECT pos, entry FROM word_lists WHERE list_name = '{name}' AND trim(entry) <> '' "
            f"QUALIFY row_number() OVER (PARTITION BY pos ORDER BY entry) = 1)")


SCREEN_KEYWORDS_SQL = f"""
WITH topic AS {_list_cte('topic')}, block AS {_list_cte('block')},
th AS (SELECT a.row_key, t.entry, t.pos FROM articles a JOIN topic t ON strpos(a.content, t.entry) > 0),
bh AS (SELECT DISTINCT a.row_key FROM articles a JOIN block b ON strpos(a.content, b.entry) > 0)
SELECT a.row_key, a.kind, a.publisher, arg_min(th.entry, th.pos) AS first_topic,
       CAST(count(DISTINCT th.entry) AS INT) AS n_topics
FROM articles a JOIN th ON a.row_key = th.row_key
WHERE a.row_key NOT IN (SELECT row_key FROM bh)
GROUP BY a.row_key, a.kind, a.publisher
"""


def match_keyword_lists(spark: SparkSession, base: str) -> DataFrame:
    """First hit from the topic list and from the area list of each article."""
    topic, area = _terms(spark, base, "topic"), _terms(spark, base, "area")
    found = R.with_hits(_articles(spark, base).select("row_key", "content"), "content", topics=topic, areas=area)
    out = found.select("row_key", F.get("topics", 0).alias("topic_hit"), F.get("areas", 0).alias("area_hit"))
    return (out.filter(F.col("topic_hit").isNotNull() | F.col("area_hit").isNotNull())
               .withColumn("both", F.col("topic_hit").isNotNull() & F.col("area_hit").isNotNull()))


MATCH_KEYWORD_LISTS_SQL = f"""
WITH topic AS {_list_cte('topic')}, area AS {_list_cte('area')},
t AS (SELECT a.row_key, arg_min(t.entry, t.pos) AS topic_hit FROM articles a JOIN topic t ON strpos(a.content, t.entry) > 0 GROUP BY 1),
r AS (SELECT a.row_key, arg_min(r.entry, r.pos) AS area_hit FROM articles a JOIN area r ON strpos(a.content, r.entry) > 0 GROUP BY 1)
SELECT coalesce(t.row_key, r.row_key) AS row_key, t.topic_hit, r.area_hit,
       (t.topic_hit IS NOT NULL AND r.area_hit IS NOT NULL) AS both
FROM t FULL OUTER JOIN r ON t.row_key = r.row_key
"""


def first_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Articles counted under the first topic word each contains; unmatched ones under NULL."""
    topic = _terms(spark, base, "topic")
    a = R.with_hits(_articles(spark, base).select("content"), "content", topics=topic)
    return a.groupBy(F.get("topics", 0).alias("word")).agg(F.count(F.lit(1)).alias("n"))


FIRST_KEYWORD_COUNTS_SQL = f"""
WITH topic AS {_list_cte('topic')},
f AS (SELECT a.row_key, (SELECT arg_min(t.entry, t.pos) FROM topic t WHERE strpos(a.content, t.entry) > 0) AS word
      FROM articles a)
SELECT word, count(*) AS n FROM f GROUP BY word
"""


# ---------------------------------------------------------------- outline rules

def _outline_rules(spark: SparkSession, base: str) -> DataFrame:
    wl = read_table(spark, base, "word_lists").filter(F.col("list_name") == "outline").dropDuplicates(["pos"])
    return R.outline_rule_table(wl)


def outline_rule_table(spark: SparkSession, base: str) -> DataFrame:
    """Standalone and parent-child keyword rules built from the outline lines."""
    return _outline_rules(spark, base).select("rule_id", "kind", "terms")


OUTLINE_RULES_CTE = """
o AS (SELECT DISTINCT trim(split_part(entry, '->', 1)) AS id,
                      trim(substr(entry, strpos(entry, '->') + 2)) AS term
      FROM (SELECT DISTINCT pos, entry FROM word_lists WHERE list_name = 'outline')
      WHERE strpos(entry, '->') > 0),
ov AS (SELECT * FROM o WHERE id <> '' AND term <> ''),
rules AS (
  SELECT id AS rule_id, 'standalone' AS kind, [term] AS terms FROM ov WHERE strpos(id, '-') = 0
  UNION ALL
  SELECT c.id, 'pair', [p.term, c.term] FROM ov c JOIN ov p
    ON p.id = regexp_replace(c.id, '-[^-]*$', '')
  WHERE len(string_split(c.id, '-')) >= 3)
"""

OUTLINE_RULE_TABLE_SQL = f"WITH {OUTLINE_RULES_CTE} SELECT rule_id, kind, terms FROM rules"


def outline_rule_hits(spark: SparkSession, base: str) -> DataFrame:
    """Articles matched by every outline rule, zero counts included."""
    rules = R.collect_rules(_outline_rules(spark, base))
    return R.rule_hit_counts(_articles(spark, base).select("content"), "content", rules)


OUTLINE_RULE_HITS_SQL = f"""
WITH {OUTLINE_RULES_CTE}
SELECT r.rule_id, r.terms,
       (SELECT count(*) FROM articles a
        WHERE a.content IS NOT NULL AND list_bool_and(list_transform(r.terms, lambda t: strpos(a.content, t) > 0))) AS n
FROM rules r
"""

FUNNEL_START, FUNNEL_END = dt.datetime(2024, 3, 15), dt.datetime(2024, 5, 15)


def _in_range() -> Column:
    return (F.col("fetch_time") >= utc_instant(FUNNEL_START)) & (F.col("fetch_time") < utc_instant(FUNNEL_END))


def _funnel_flags(spark: SparkSession, base: str, articles: DataFrame) -> DataFrame:
    """Which stages each article passes. One search finds the terms of all lists and rules."""
    rules = R.collect_rules(_outline_rules(spark, base))
    lists = {name: [(w,) for w in _terms(spark, base, name)] for name in ("block", "allow")}
    found = R.match_terms(articles.select("row_key", "content", "fetch_time"), "content",
                          {**lists, "places": [r.terms for r in rules]})
    return found.select("row_key", _in_range().alias("s1"), (F.size("block") == 0).alias("s2"),
                        R.rule_ids(F.col("places"), rules).alias("matched_rules"), (F.size("places") > 0).alias("s3"),
                        (F.size("allow") > 0).alias("s4"))


def outline_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Articles surviving the time range, block list, outline rules and allow list."""
    f = _funnel_flags(spark, base, _articles(spark, base).filter(_in_range()))
    return f.filter(F.col("s2") & F.col("s3") & F.col("s4")).select("row_key", "matched_rules")


def outline_funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Survivors after each funnel stage, from one scan with cumulative conditional counts."""
    f = _funnel_flags(spark, base, _articles(spark, base))
    s1 = F.col("s1")
    s2 = s1 & F.col("s2")
    s3 = s2 & F.col("s3")
    s4 = s3 & F.col("s4")
    counts = f.agg(F.count(F.lit(1)).alias("c0"), F.count_if(s1).alias("c1"), F.count_if(s2).alias("c2"),
                   F.count_if(s3).alias("c3"), F.count_if(s4).alias("c4"))
    return counts.selectExpr("stack(5, 0, 'input', c0, 1, 'time_range', c1, 2, 'block', c2, "
                             "3, 'rules', c3, 4, 'allow', c4) as (stage, stage_name, survivors)")


def run_outline_funnel(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write funnel survivors to ``out_dir`` as JSON lines and return the stage counts.

    The counts come from ``observe`` on the same scan that writes survivors.
    """
    from pyspark.sql import Observation
    f = _funnel_flags(spark, base, _articles(spark, base))
    obs = Observation("funnel")
    s1 = F.col("s1")
    s2 = s1 & F.col("s2")
    s3 = s2 & F.col("s3")
    s4 = s3 & F.col("s4")
    observed = f.observe(obs, F.count(F.lit(1)).alias("input"), F.count_if(s1).alias("time_range"),
                         F.count_if(s2).alias("block"), F.count_if(s3).alias("rules"),
                         F.count_if(s4).alias("allow"))
    observed.filter(s4).select("row_key", "matched_rules").write.mode("overwrite").json(out_dir)
    m = obs.get
    rows = [(i, name, int(m[name])) for i, name in enumerate(["input", "time_range", "block", "rules", "allow"])]
    return spark.createDataFrame(rows, "stage int, stage_name string, survivors long")


_FUNNEL_BASE = f"""
WITH {OUTLINE_RULES_CTE},
block AS {_list_cte('block')}, allow AS {_list_cte('allow')},
f AS (
  SELECT a.row_key,
    (a.fetch_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND a.fetch_time < TIMESTAMPTZ '2024-05-15 00:00:00+00') AS s1,
    NOT coalesce((SELECT bool_or(strpos(a.content, b.entry) > 0) FROM block b), false) AS s2,
    (SELECT list_sort(list(r.rule_id)) FROM rules r
      WHERE a.content IS NOT NULL AND list_bool_and(list_transform(r.terms, lambda t: strpos(a.content, t) > 0))) AS mr,
    coalesce((SELECT bool_or(strpos(a.content, w.entry) > 0) FROM allow w), false) AS s4
  FROM articles a)
"""

OUTLINE_FUNNEL_SQL = _FUNNEL_BASE + """
SELECT row_key, mr AS matched_rules FROM f
WHERE s1 AND s2 AND mr IS NOT NULL AND len(mr) > 0 AND s4
"""

OUTLINE_FUNNEL_COUNTS_SQL = _FUNNEL_BASE + """,
c AS (SELECT count(*) AS c0, count(*) FILTER (WHERE s1) AS c1, count(*) FILTER (WHERE s1 AND s2) AS c2,
             count(*) FILTER (WHERE s1 AND s2 AND coalesce(len(mr), 0) > 0) AS c3,
             count(*) FILTER (WHERE s1 AND s2 AND coalesce(len(mr), 0) > 0 AND s4) AS c4 FROM f)
SELECT * FROM (
  SELECT 0 AS stage, 'input' AS stage_name, c0 AS survivors FROM c UNION ALL
  SELECT 1, 'time_range', c1 FROM c UNION ALL SELECT 2, 'block', c2 FROM c UNION ALL
  SELECT 3, 'rules', c3 FROM c UNION ALL SELECT 4, 'allow', c4 FROM c)
"""


# ---------------------------------------------------------------- hazard tagging

def _tag_rules(spark: SparkSession, base: str) -> list[R.TagRule]:
    return R.collect_tag_rules(read_table(spark, base, "tag_rules"))


def tag_hazard_codes(spark: SparkSession, base: str) -> DataFrame:
    """Hazard codes from conjunctive keyword rules for every article."""
    a = _articles(spark, base).select("row_key", "content", "code")
    tagged = R.classify_by_rules(a, "content", "code", _tag_rules(spark, base))
    return tagged.select("row_key", "matched_rules", "codes", "code", "changed")


def code_change_outputs(tagged: DataFrame, written_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Cells writing changed codes back to the store, and one JSON change notice per changed row."""
    changed = tagged.filter("changed")
    cells = changed.select("row_key", F.lit("info").alias("family"), F.lit("code").alias("qualifier"),
                           F.col("code").alias("value"), F.lit(written_at).cast("timestamp").alias("cell_ts"))
    notices = changed.select(F.col("row_key").alias("key"),
                             F.to_json(F.struct("row_key", "code")).alias("value"))
    return cells, notices


TAG_HAZARD_CODES_SQL = """
WITH r AS (SELECT rule_id, code, string_split(rule, '&&') AS parts FROM tag_rules WHERE trim(rule) <> ''),
m AS (
  SELECT a.row_key, r.rule_id, r.code FROM articles a JOIN r
    ON a.content IS NOT NULL AND strpos(a.content, r.parts[1]) > 0
   AND list_bool_and(list_transform(r.parts[2:], lambda p: regexp_matches(a.content, p))) IS NOT FALSE),
g AS (SELECT row_key, list(rule_id ORDER BY rule_id) AS matched_rules,
             arg_max(code, rule_id) AS last_code FROM m GROUP BY row_key),
fc AS (SELECT row_key, list(code ORDER BY first_id) AS codes FROM
        (SELECT row_key, code, min(rule_id) AS first_id FROM m GROUP BY row_key, code) GROUP BY row_key)
SELECT a.row_key, coalesce(g.matched_rules, []) AS matched_rules, coalesce(fc.codes, []) AS codes,
       coalesce(g.last_code, a.code) AS code,
       coalesce(g.last_code, a.code) IS DISTINCT FROM a.code AS changed
FROM articles a LEFT JOIN g ON a.row_key = g.row_key LEFT JOIN fc ON a.row_key = fc.row_key
"""

# Hazard codes and the labels they stand for; any other code means "other".
CODE_LABELS = {"FLOOD": "flood", "QUAKE": "quake", "FIRE": "fire", "STORM": "storm", "DROUGHT": "drought"}


def evaluate_rule_codes(spark: SparkSession, base: str) -> DataFrame:
    """Rule-assigned codes against hand labels: label-by-prediction counts and accuracy."""
    a = _articles(spark, base).select("row_key", "content", "code", "label").filter(F.col("label").isNotNull())
    tagged = R.classify_by_rules(a, "content", "code", _tag_rules(spark, base))
    mapping = F.create_map(*[x for k, v in CODE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    pred = tagged.select("label", F.coalesce(F.try_element_at(mapping, F.col("code")), F.lit("other"))
                         .alias("predicted"))
    pairs = pred.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return pairs.withColumn(
        "accuracy",
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).over(w) / F.sum("n").over(w))


EVALUATE_RULE_CODES_SQL = """
WITH r AS (SELECT rule_id, code, string_split(rule, '&&') AS parts FROM tag_rules WHERE trim(rule) <> ''),
m AS (
  SELECT a.row_key, arg_max(r.code, r.rule_id) AS last_code FROM articles a JOIN r
    ON a.content IS NOT NULL AND strpos(a.content, r.parts[1]) > 0
   AND list_bool_and(list_transform(r.parts[2:], lambda p: regexp_matches(a.content, p))) IS NOT FALSE
  GROUP BY a.row_key),
p AS (SELECT a.label, CASE coalesce(m.last_code, a.code) WHEN 'FLOOD' THEN 'flood' WHEN 'QUAKE' THEN 'quake'
        WHEN 'FIRE' THEN 'fire' WHEN 'STORM' THEN 'storm' WHEN 'DROUGHT' THEN 'drought' ELSE 'other' END AS predicted
      FROM articles a LEFT JOIN m ON a.row_key = m.row_key WHERE a.label IS NOT NULL)
SELECT label, predicted, count(*) AS n,
       (SELECT avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) FROM p) AS accuracy
FROM p GROUP BY label, predicted
"""


# ---------------------------------------------------------------- duplicates

def annotate_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint group size and first fifty member keys for every article with a fingerprint."""
    a = _articles(spark, base).select("row_key", "content_md5")
    return D.annotate_duplicates(a, "row_key", "content_md5", 50)


ANNOTATE_DUPLICATES_SQL = """
WITH v AS (SELECT row_key, content_md5 FROM articles WHERE content_md5 IS NOT NULL AND content_md5 <> ''),
g AS (SELECT content_md5, count(*) AS n_copies,
             list_slice(list(row_key ORDER BY row_key COLLATE "C"), 1, 50) AS members FROM v GROUP BY 1)
SELECT v.row_key, v.content_md5, g.n_copies, g.members FROM v JOIN g USING (content_md5)
"""


# ---------------------------------------------------------------- stories and dates

STORY_TABLE = "pressroom_story_summaries"


def summarize_stories(spark: SparkSession, base: str, table: str = STORY_TABLE) -> DataFrame:
    """Per story, who published it first and when, with its number of articles and their reads.

    A story is all articles with one fingerprint. The summaries are also appended to ``table``.
    """
    a = _articles(spark, base).filter(F.col("content_md5") != "")
    ts, _ = parse_mixed_time(F.col("pub_time"))
    reads = K.max_numeric_versions(read_table(spark, base, "article_cells"), "stat", "read_count").select("row_key", "max_read")
    timed = a.select("row_key", "content_md5", "publisher", ts.alias("ts")).join(reads, "row_key", "left")
    # structs compare field by field
    first = F.min(F.struct(F.col("ts").isNull(), "ts", "row_key", "publisher"))
    stories = timed.groupBy("content_md5").agg(first.alias("first"), F.count(F.lit(1)).alias("n_articles"),
                                               F.sum(F.col("max_read").cast("decimal(28,0)")).alias("reads"))
    summaries = cut_lineage(stories.select(
        "content_md5", F.col("first.publisher").alias("first_publisher"),
        F.date_format("first.ts", "yyyy-MM-dd HH:mm:ss").alias("first_time"), "n_articles", F.col("reads").cast("decimal(38,0)")))
    append_rows(summaries, table)
    return summaries


def derive_article_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per article, its publication day, how many days later it was fetched, and the Sunday that follows.

    Calendar days are those of UTC+8. All are null without a valid publication time.
    """
    ts, _ = parse_mixed_time(F.col("pub_time"))
    a = _articles(spark, base).select("row_key", "fetch_time", ts.alias("ts"))
    known = F.col("ts").isNotNull()
    pub, fetched = (F.to_date(F.from_utc_timestamp(c, "+08:00")) for c in ("ts", "fetch_time"))
    spent = F.expr("(unix_micros(fetch_time) - unix_micros(ts)) div 86400000000")
    return a.select("row_key", pub.alias("pub_day"), F.date_format(pub, "MM").alias("pub_month"),
                    F.date_add(pub, 1).alias("day_after"), F.when(known, F.datediff(fetched, pub)).alias("days_late"),
                    F.when(known, spent).cast("int").alias("full_days"), F.next_day(pub, "Sunday").alias("next_sunday"))


def merge_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles and crawl documents counted by the first topic word in each, side by side."""
    documents = FD.harmonize(FD.parse_feed_lines(read_table(spark, base, "feed_lines")))
    texts = _articles(spark, base).select("content", F.lit(1).alias("article")).union(documents.select("content", F.lit(0)))
    found = R.with_hits(texts, "content", topics=_terms(spark, base, "topic"))
    counts = cut_lineage(found.groupBy(F.get("topics", 0).alias("word")).agg(
        F.sum("article").alias("n_articles"), F.sum(1 - F.col("article")).alias("n_documents"), F.count(F.lit(1)).alias("n")))
    LOG.info("merge_keyword_counts counted %d texts", counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    return counts


MERGE_KEYWORD_COUNTS_SQL = f"""
WITH topic AS {_list_cte('topic')},
d AS (SELECT json_extract_string(CAST(line AS JSON), '$.' || CASE json_extract_string(CAST(line AS JSON), '$.table')
             WHEN 'MB_TABLE' THEN 'mb' WHEN 'WEB_TABLE' THEN 'web' WHEN 'ART_TABLE' THEN 'art' WHEN 'BBS_TABLE' THEN 'bbs'
             ELSE 'none' END || '_content') AS content
      FROM feed_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
t AS (SELECT content, 1 AS article FROM articles UNION ALL SELECT content, 0 FROM d),
f AS (SELECT article, (SELECT arg_min(w.entry, w.pos) FROM topic w WHERE strpos(t.content, w.entry) > 0) AS word FROM t)
SELECT word, CAST(sum(article) AS BIGINT) AS n_articles, CAST(sum(1 - article) AS BIGINT) AS n_documents, count(*) AS n
FROM f GROUP BY word
"""
