"""Find personal data and credentials in texts with patterns and boosted trees.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers and
check them (parts up to 255, Luhn digit, number of digits). These base spans always
count.

More spans come from generators of high recall, which propose every long token and
every long number, overlapping the base spans or not. Gradient-boosted trees score
them by format (length, shares of digits and capitals, changes between letters and
digits, different characters) and by context (a word such as ``password`` or ``call``
before them). The trees learn from all of the texts themselves: what passed a check, or
follows such a word, counts as sensitive, and plain words and numbers do not. The
lowest score at which nine of ten accepted candidates are sensitive becomes the threshold;
for it, each half of the texts is scored by trees of the other half. Accepted candidates that touch no base span are added, as kinds
``secret`` and ``number``.

All work on texts is DataFrame expressions and ``pyspark.ml``. Texts are read twice:
to learn, where equal candidates are counted, and for the spans.
Null texts count as empty and have no spans. Repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import in_share
from pressroom.session import cut_lineage

#: Share of accepted candidates that must be sensitive.
PRECISION = 0.9

# An attempt begins where a run of its characters begins or where the last match
# ended, and runs are never given back; long runs then take linear time. Patterns that
# begin with a digit try it first, because looking back at every character takes much longer.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TOKEN = r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+"
MIXED = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+"
NUMBER = r"[0-9](?<![0-9]{2})(?:[\x20().-]{0,2}+[0-9]){6,}+"
CUE = r"(?i)(password|passwd|pwd|secret|token|api.?key|call|phone|tel|card|ssn|account)[^A-Za-z0-9]*$"
FEATURES = ["size", "digits", "capitals", "changes", "different", "gaps", "cue"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {"email": F.lit(True), "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": F.when(size.between(16, 19), _luhn(value)).otherwise(False), "phone": size.between(8, 15)}[kind]


def _spans(text: Column, pattern: str, valid: Column | None = None, mark: str | None = None, check=None) -> Column:
    """Start, end, value and the text just before, of each match that passes ``check``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.substring(x["gap"], -16, 16).alias("before"))
        good = x["value"].isNotNull() & (check(x["value"]) if check else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    made = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), step,
                       lambda acc: acc["spans"])
    here = text.rlike(pattern) if mark is None else text.contains(mark) & text.rlike(pattern)
    return F.when(here, made).otherwise(F.array().cast(kind))


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))


def _features(spans: DataFrame) -> DataFrame:
    """``span`` with its features."""
    value = F.col("span.value")
    size = F.length(value)

    def share(others: str) -> Column:
        return F.length(F.regexp_replace(value, others, "")) / size

    changes = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", ""))
    return spans.select("*", size.cast("double").alias("size"), share("[^0-9]").alias("digits"),
                        share("[^A-Z]").alias("capitals"), changes.cast("double").alias("changes"),
                        F.size(F.array_distinct(F.split(value, ""))).cast("double").alias("different"),
                        share("[^ ().-]").alias("gaps"),
                        F.col("span.before").rlike(CUE).cast("double").alias("cue"))


def _labelled(docs: DataFrame) -> DataFrame:
    """The labelled candidates of all texts, equal ones counted, and in which half their texts are."""
    first = in_share(F.xxhash64("text"), 1, 2).alias("first")
    spans = docs.select(first, F.explode(F.concat(_spans(F.col("text"), TOKEN), _spans(F.col("text"), NUMBER))).alias("span"))
    value = F.col("span.value")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    good = F.col("span.before").rlike(CUE) | _valid("card", value) | F.col("span.before").endswith("+")
    # a token of letters and digits without such a word before it may be either, and teaches nothing
    known = _features(spans.withColumn("label", good.cast("int")).filter(good | ~mixed))
    return known.groupBy("first", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _fit_trees(labelled: DataFrame) -> PipelineModel:
    # half of the labels come from the context, so the trees must also learn formats without it
    blind = labelled.withColumn("cue", F.lit(0.0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=1, maxMemoryInMB=64)
    return PipelineModel([assembler, trees.fit(assembler.transform(labelled.unionByName(blind)))])


def fit_candidates(docs: DataFrame) -> tuple[PipelineModel, float] | None:
    """The trees fitted on all texts and their threshold, or None where the texts teach nothing.

    For the threshold, each half of the texts is scored by trees that learned from the other half.
    """
    labelled = cut_lineage(_labelled(docs))
    halves = [labelled.filter("first"), labelled.filter("not first")]
    taught = [half.select("label").distinct().count() == 2 for half in halves]
    if labelled.select("label").distinct().count() < 2:
        return None
    model = _fit_trees(labelled)
    judges = [_fit_trees(half) if both else model for half, both in zip(halves, taught, strict=True)]
    scored = judges[1].transform(halves[0]).unionByName(judges[0].transform(halves[1])).select(
        "label", "n", F.floor(vector_to_array("probability")[1] * 50).alias("level"))
    levels = scored.groupBy("level").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).collect()
    threshold, good, total = 1.01, 0, 0
    for row in sorted(levels, key=lambda r: -r.level):
        good, total = good + row.good, total + row.n
        if good >= PRECISION * total:
            threshold = row.level / 50
    return model, max(threshold, 0.5)


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``base`` spans by kind, and ``added`` spans.

    ``base`` has an array of start, end (code points, end exclusive) and value for each
    of email, ip, card and phone; ``added`` has kind, start and end.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    content = F.col("text")
    base = [_spans(content, p, mark=MARKS[k], check=lambda v, k=k: _valid(k, v)).alias(k) for k, p in PATTERNS.items()]
    fitted = fit_candidates(docs)
    found = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "key", *base,
                                    _spans(content, MIXED).alias("secret"), _spans(content, NUMBER).alias("number")))
    taken = F.concat(*PATTERNS)
    named = F.concat(*(_named(k) for k in ("secret", "number")))
    free = F.filter(named, lambda c: ~F.exists(taken, lambda b: (b["start"] < c["span"]["end"])
                                               & (c["span"]["start"] < b["end"])))
    if fitted:
        model, threshold = fitted
        open_spans = found.select("row", F.explode(free).alias("c")).select("row", "c.kind", "c.span")
        scored = model.transform(_features(open_spans)).filter(vector_to_array("probability")[1] >= threshold)
        added = scored.groupBy("row").agg(F.sort_array(F.collect_list(
            F.struct(F.when(F.col("kind") == "secret", 0).otherwise(1).alias("rank"), "span.start", "span.end", "kind")
        )).alias("added"))
        found = found.join(added, "row", "left")
    else:
        found = found.withColumn("added", F.lit(None).cast("array<struct<rank:int,start:int,end:int,kind:string>>"))
    return found.select(F.col("key").alias(key), F.struct(*PATTERNS).alias("base"),
                        F.transform(F.coalesce("added", F.array()), lambda s: F.struct(
                            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))
