"""Score texts for quality with a regularised quadratic discriminant.

Every text is described by a few statistics: how long it is, how often its words, lines and
neighbouring words repeat, and how much of it is capitals, digits, symbols or letters beyond
ASCII. Shares are taken as logarithms, which brings them near a normal distribution. Each of
the two classes then is one normal distribution over these numbers. Its covariance is shrunk
towards a multiple of the identity, by the amount that the Ledoit-Wolf estimate finds best, so
that it can be inverted even where a class has few texts or a constant statistic.

A text's score is the chance of the good class: the difference of the two log densities, each
from a Mahalanobis distance that uses the inverse of the covariance's Cholesky factor, which is
computed once, and of the classes' shares.

Spark reads the texts once and writes their statistics to the checkpoint folder. The classes'
means and covariances are sums over all labelled texts, so learning takes no sample.

Null and empty texts have the statistics of no words and get a score like any other. Repeated
rows each get their own score. Labels with a null key or mark are left out; of several labels
for one key the highest counts. If one class has no labelled text, all texts get the other's
mark as their score, and 0 if both have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import named
from pressroom.llm.words import U64, mix, name_spans, per_piece, split_words, text_bytes
from pressroom.session import cut_lineage, ship_package

#: Added to shares before the logarithm, so that small ones do not differ much.
OFFSET = 0.1
#: Least variance, as a part of a statistic's usual one.
LITTLE = 1e-3
#: Kinds of bytes: capitals, small letters, digits, white space, usual marks, other symbols, beyond ASCII.
KINDS = np.full(256, 5)
KINDS[ord("A"):ord("Z") + 1], KINDS[ord("a"):ord("z") + 1], KINDS[ord("0"):ord("9") + 1] = 0, 1, 2
KINDS[9:14], KINDS[32], KINDS[128:] = 3, 3, 6
KINDS[[ord(c) for c in ".,;:'\"-()?"]] = 4


def held_out(key: Column) -> Column:
    """Whether a row is kept from learning: one in five, by its key."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def _different(names: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """How many different names each text has."""
    with np.errstate(over="ignore"):
        own = mix(names + texts.astype(U64) * U64(0x9E3779B97F4A7C15))
    return np.bincount(texts[np.unique(own, return_index=True)[1]], minlength=n)


def describe(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    n = len(texts)
    words = split_words(texts)
    owner, data = words.texts(), words.data
    _, offsets = text_bytes(texts)
    of = np.repeat(np.arange(n), np.diff(offsets))
    kinds = KINDS[data]
    bytes_of = np.bincount(of * 7 + kinds, minlength=7 * n).reshape(n, 7)
    last = kinds[words.ends - 1]
    ends = np.bincount(owner[(last == 5)], minlength=n)
    again = np.bincount(owner[1:][(words.names[1:] == words.names[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    # a line is what stands between two line breaks
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    lines = of[starts]
    count, n_lines = np.diff(words.first), np.bincount(lines, minlength=n)
    letters, solid = bytes_of[:, [0, 1, 6]].sum(1), bytes_of.sum(1) - bytes_of[:, 3]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log(part / np.maximum(whole, 1) + OFFSET)

    return np.column_stack([
        np.log1p(count), np.log1p(solid / np.maximum(count, 1)),
        np.log1p(_different(words.names, owner, n)) / np.log(count + 2), share(again, count),
        share(bytes_of[:, 0], letters), share(bytes_of[:, 2], solid), share(bytes_of[:, 4], solid),
        share(bytes_of[:, 5], solid), share(ends, count), share(bytes_of[:, 6], solid), share(n_lines, count),
        share(n_lines - _different(name_spans(data, starts, stops), lines, n), n_lines)])


class Discriminant(NamedTuple):
    """Per class, the bad one first: mean, inverse Cholesky factor, and the constant of its log density and share."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        """The chance that each row belongs to the good class."""
        log = [c - ((found - m) @ f.T) ** 2 @ np.ones(len(m)) / 2
               for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def _sums(marked: DataFrame, centre: np.ndarray, scale: np.ndarray) -> dict[int, tuple[float, np.ndarray, np.ndarray, float]]:
    """Per mark: rows, sums, sums of products and of fourth powers of the lengths, of the statistics less ``centre``."""
    size = len(scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 + size + size * size))
        for batch in batches:
            found, mark = _rows(batch.column("found"), size), batch.column("mark").to_numpy()
            for k in (0, 1):
                own = (found[mark == k] - centre[k]) / scale
                total[k] += np.concatenate([[len(own), ((own ** 2).sum(1) ** 2).sum()], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat([0, 1], total.shape[1])),
                                          pa.array(np.tile(np.arange(total.shape[1]), 2)), pa.array(total.ravel())],
                                         ["mark", "place", "value"])

    sums = marked.mapInArrow(run, "mark long, place long, value double").groupBy("mark", "place").agg(F.sum("value").alias("value"))
    total = np.zeros((2, 2 + size + size * size))
    for row in sums.collect():  # a fixed number of rows
        total[row.mark, row.place] = row.value
    return {k: (t[0], t[2:2 + size], t[2 + size:].reshape(size, size), t[1]) for k, t in enumerate(total)}


def _rows(found: pa.Array, size: int) -> np.ndarray:
    return found.flatten().to_numpy().reshape(-1, size)


def shrink(covariance: np.ndarray, fourth: float, n: float) -> np.ndarray:
    """The Ledoit-Wolf estimate: a mix with a multiple of the identity. ``fourth`` is the mean fourth power of the lengths."""
    size = len(covariance)
    level = np.trace(covariance) / size
    apart = ((covariance - level * np.eye(size)) ** 2).sum()
    noise = max(0.0, fourth - (covariance ** 2).sum()) / n
    part = min(1.0, noise / apart) if apart > 0 else 1.0
    return (1 - part) * covariance + (part * level + LITTLE) * np.eye(size)


def fit_discriminant(marked: DataFrame, size: int) -> Discriminant | float:
    """Learn from ``found`` (statistics) and ``mark`` (1: good); a number if only one class has rows."""
    plain = _sums(marked, np.zeros((2, size)), np.ones(size))
    counts = np.array([plain[k][0] for k in (0, 1)])
    if not counts.all():
        return float(counts[1] > 0)
    means = np.array([plain[k][1] / counts[k] for k in (0, 1)])
    both = sum(plain[k][1] for k in (0, 1)) / counts.sum()
    spread = np.diag(sum(plain[k][2] for k in (0, 1))) / counts.sum() - both ** 2
    scale = np.sqrt(np.maximum(spread, LITTLE ** 2))
    factors, constants = [], []
    for k, (n, _, products, fourth) in _sums(marked, means, scale).items():
        lower = np.linalg.cholesky(shrink(products / n, fourth / n, n))
        factors.append(np.linalg.inv(lower) / scale)
        constants.append(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  mark: str = "quality") -> DataFrame:
    """One row per text: ``key``, held_out and score (0 to 1, higher: better)."""
    ship_package()
    docs = docs.select(named(key).alias("key"), named(text).cast("string").alias("text"))
    size = describe(pa.array([""])).shape[1]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = describe(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, size), pa.int32()), found.ravel())
        return pa.RecordBatch.from_arrays([batch.column("key"), lists], ["key", "found"])

    kind = docs.schema["key"].dataType.simpleString()
    described = cut_lineage(per_piece(docs, rows, f"key {kind}, found array<double>"))
    marks = (labels.select(named(key).alias("key"), named(mark).cast("int").alias("mark")).na.drop()
                   .filter(~held_out(F.col("key"))).groupBy("key").agg(F.max("mark").alias("mark")))
    fitted = fit_discriminant(described.join(marks, "key").select("found", F.col("mark").cast("long")), size)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _rows(batch.column("found"), size)
            score = fitted.score(found) if isinstance(fitted, Discriminant) else np.full(len(found), fitted)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score)], ["key", "score"])

    return described.mapInArrow(scores, f"key {kind}, score double").select(
        F.col("key").alias(key), F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out"), "score")
