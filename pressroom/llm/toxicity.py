"""Score texts for toxicity by weak supervision.

Many simple voters each say whether a text looks toxic. Most are lexicon entries, a
word or the beginning of words, that Spark finds over-represented in texts marked as
toxic; a few are patterns, such as shouting. A generative label model then estimates
by expectation maximisation how often each voter fires on toxic and on clean texts.
Voters that fire together more often than the model explains are correlated, and
their votes are discounted by it. A linear classifier learns the model's posterior
labels and scores all texts.

The lexicon, the label model and the classifier are fitted on a sample of labelled
texts of an expected size of at most ``SAMPLE``. Texts that copy each other count once
in the lexicon. Without toxic examples every score is 0.

Null and empty texts have no votes and get the score of a text without any. Repeated
rows each get their own score. Labels with a null key or mark are left out; of several
labels for one key the highest counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import in_share, pack, unpack
from pressroom.llm.words import U64, Words, alnum, mix, name_spans, per_piece, split_words
from pressroom.session import cut_lineage, ship_package

#: Labelled texts to learn from, about.
SAMPLE = 20_000
#: Lexicon entries at most, strongest first.
ENTRIES = 128
#: Bytes of the word beginnings that count as entries.
STEMS = (4, 5, 6)
PATTERNS = 2
ROUNDS = 8


def held_out(key: Column) -> Column:
    """Whether a row is kept from learning: one in four, by its key."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def _entries(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, and names of words and of their beginnings with the text of each."""
    words = split_words(texts, alnum, lower=True)
    owner = words.texts()
    names, of = [words.names], [owner]
    for size in STEMS:
        long = words.ends - words.starts > size
        names.append(name_spans(words.data, words.starts[long], words.starts[long] + size, seed=1))
        of.append(owner[long])
    return words, np.concatenate(names), np.concatenate(of)


def _signatures(words: Words) -> np.ndarray:
    """A number for each text that texts which copy most of another share: its least name of three words."""
    made = np.zeros(len(words.first) - 1, U64)
    full = np.flatnonzero(np.diff(words.first) > 2)
    if len(full):
        with np.errstate(over="ignore"):
            names = mix(mix(words.names[:-2] * U64(3) + words.names[1:-1]) * U64(3) + words.names[2:])
        owner = words.texts()
        names[owner[:-2] != owner[2:]] = ~U64(0)
        made[full] = np.minimum.reduceat(np.append(names, [~U64(0)] * 2), words.first[:-1][full])
    return made


class Scorer(NamedTuple):
    """Lexicon entries in order with their voters, and the classifier's weights."""

    names: np.ndarray
    voters: np.ndarray
    weights: np.ndarray

    def votes(self, texts: pa.Array) -> np.ndarray:
        """One row of votes per text: lexicon entries, then patterns, then a constant."""
        _, found, owner = _entries(texts)
        made = np.zeros((len(texts), len(self.names) + PATTERNS + 1))
        made[:, -1] = 1
        if len(self.names):
            seen = np.zeros(1 << 16, bool)
            seen[(self.names >> U64(48)).astype(np.int64)] = True
            maybe = np.flatnonzero(seen[(found >> U64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.names, found[maybe]), len(self.names) - 1)
            good = self.names[at] == found[maybe]
            made[owner[maybe[good]], self.voters[at[good]]] = 1
        for i, text in enumerate(texts.to_pylist()):
            if text:
                made[i, -3] = text.isupper()
                made[i, -2] = 20 * text.count("!") > len(text)
        return made

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.votes(texts) @ self.weights)))


def label_model(votes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The posterior label of each text from its votes; ``marks`` start the estimates.

    A silent voter abstains: an entry of one language says nothing of texts in another.
    That no voter fires is a vote of its own.
    """
    votes = np.column_stack([votes, votes.max(axis=1, initial=0) == 0]).astype(float)
    belief = marks.astype(float)
    first = [(belief @ votes + 0.1) / (belief.sum() + 1), ((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1)]
    share = np.clip(marks.mean(), 1e-3, 0.5)
    for _ in range(ROUNDS):
        # the first estimates count as much as the texts themselves, so the labels keep their meaning
        fires = [(b @ votes + n * f) / (b.sum() + n)
                 for b, f, n in zip((belief, 1 - belief), first, (marks.sum() + 1, (1 - marks).sum() + 1), strict=True)]
        left = votes - belief[:, None] * fires[0] - (1 - belief[:, None]) * fires[1]
        spread = np.sqrt((left ** 2).mean(0)) + 1e-9
        together = np.clip((left.T @ left) / len(left) / np.outer(spread, spread), 0, 1)
        discount = 1 / np.maximum((together * (together > 0.2)).sum(0), 1)
        said = votes * (np.log(fires[0] / fires[1]) * discount)
        belief = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + said.sum(1), -30, 30)))
    return belief


def fit_line(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty; a bound on the curve keeps steps from overshooting."""
    weights = np.zeros(votes.shape[1])
    curve = np.linalg.inv(votes.T @ votes / 4 + 0.1 * np.eye(len(weights)))
    for _ in range(300):
        score = 1 / (1 + np.exp(-np.clip(votes @ weights, -30, 30)))
        weights = weights + curve @ (votes.T @ (labels - score) - 0.1 * weights)
    return weights


def fit_scorer(labelled: DataFrame) -> Scorer:
    """Learn from ``text`` and ``mark`` (1: toxic)."""
    def entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, names, of = _entries(batch.column("text"))
        alike = _signatures(words)
        once = np.unique(np.stack([names, of.astype(U64)]), axis=1)
        of = once[1].astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(once[0].view(np.int64)), pa.array(alike[of].view(np.int64)), batch.column("mark").take(pa.array(of))],
            ["entry", "alike", "mark"])

    toxic = labelled.filter("mark = 1").count()
    found = per_piece(labelled, entries, "entry long, alike long, mark int").distinct()
    counts = found.groupBy("entry").agg(F.sum("mark").alias("toxic"), F.sum(1 - F.col("mark")).alias("clean"))
    strong = counts.filter((F.col("toxic") >= max(2, toxic // 200)) & (F.col("toxic") > 8 * F.col("clean")))
    rows = strong.orderBy(F.desc("toxic"), "clean", "entry").limit(ENTRIES).collect()
    names = np.array([r.entry for r in rows], np.int64).view(U64)
    order = np.argsort(names)
    scorer = Scorer(names[order], order, np.zeros(0))
    size = len(names) + PATTERNS + 1

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = scorer.votes(batch.column("text")).astype(np.int8)
        return pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes]), batch.column("mark")], ["votes", "mark"])

    table = per_piece(labelled, vote, "votes binary, mark int").toPandas()
    if not toxic or not len(table):
        return scorer._replace(weights=np.append(np.zeros(size - 1), -20.0))
    votes = np.frombuffer(b"".join(map(bytes, table["votes"])), np.int8).reshape(-1, size).astype(float)
    belief = label_model(votes[:, :-1], table["mark"].to_numpy())
    return scorer._replace(weights=fit_line(votes, belief))


def learn_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "toxic",
                 sample: int = SAMPLE) -> Scorer:
    """Learn from the labelled texts that are not held out."""
    ship_package()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    marks = (labels.select(F.col(key).alias("key"), F.col(mark).cast("int").alias("mark")).na.drop()
                   .filter(~held_out(F.col("key"))).groupBy("key").agg(F.max("mark").alias("mark")))
    chosen = marks.filter(in_share(F.xxhash64("key"), sample, marks.count()))
    # the sample's size is bounded, so its keys can be sent to every task
    return fit_scorer(cut_lineage(docs.join(F.broadcast(chosen), "key").select("text", "mark")))


def _scored(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """``row`` and ``score`` for rows of ``row`` and ``text``."""
    sent = rows.sparkSession.sparkContext.broadcast(scorer)

    def scores(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sent.value.score(batch.column("text")))],
                                          ["row", "score"])

    return per_piece(rows, scores, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "toxic",
                   sample: int = SAMPLE) -> DataFrame:
    """One row per text: ``key``, held_out and score (0 to 1)."""
    scorer = learn_scorer(docs, labels, key, text, mark, sample)
    found = _scored(docs.select(F.col(key).alias("row"), F.col(text).cast("string").alias("text")), scorer)
    return found.select(F.col("row").alias(key), F.coalesce(held_out(F.col("row")), F.lit(False)).alias("held_out"), "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float, text: str = "text", **options: str | int) -> DataFrame:
    """Keep the rows whose text scores below ``limit``, with all their columns. Each row is judged by its own text."""
    scorer = learn_scorer(docs, labels, text=text, **options)
    found = _scored(pack(docs).withColumn("text", F.col("row")[text].cast("string")), scorer)
    return unpack(found.filter(F.col("score") < limit), docs.columns)
