"""Predict the language of texts with a linear-chain conditional random field.

Every word gets a probability for each language. It depends on the word itself, its
affixes and its letter n-grams, and, by learned transitions, on the words around it,
so that texts which switch between languages are labelled part by part. The
probabilities come from the forward-backward algorithm over the whole text: blocks of
words are summed up as small matrices first, which makes long texts as fast as many
short ones. A text's language is the one with the largest share of its words.

The field is fitted on spans of up to ``SPAN`` words from a sample of labelled texts of
an expected size of at most ``SAMPLE``. The spans follow each other in random order, as
text that switches languages.

Null texts and texts without a letter are ``und`` with score 0, and so are all texts
where nothing is labelled. Repeated rows each get their own result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import in_share
from pressroom.llm.toxicity import held_out
from pressroom.llm.words import KEEP, U64, Words, mix, per_piece, split_words
from pressroom.session import ship_package

SAMPLE = 6000
SPAN = 64
BLOCK = 32
TABLE_BITS = 16
STEPS = 25


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased text belong to letters, or to characters beyond ASCII."""
    return ((data - np.uint8(97)) < 26) | (data >= 128)


def features(words: Words) -> np.ndarray:
    """For each word, its places in the weight table: the word, affixes and n-grams."""
    padded = np.zeros(len(words.data) + 8, np.uint8)
    padded[:-8] = words.data
    eights = np.ndarray(len(words.data) + 1, U64, padded, strides=(1,))
    sizes = np.minimum(words.ends - words.starts, 8)
    head = eights[words.starts] & KEEP[sizes]
    parts = [words.names]
    parts += [head & KEEP[k] for k in (2, 3, 4)]
    parts += [eights[np.maximum(words.ends - k, words.starts)] & KEEP[np.minimum(sizes, k)] for k in (2, 3, 4)]
    parts += [(head >> U64(8 * k)) & KEEP[3] for k in (1, 2, 3)]
    with np.errstate(over="ignore"):
        return np.stack([((p + U64(i + 1)) * U64(0x9E3779B97F4A7C15) ^ (p >> U64(7))) * U64(0xD6E8FEB86659FD93)
                         >> U64(64 - TABLE_BITS) for i, p in enumerate(parts)], axis=1).astype(np.int32)


def chain(emitted: np.ndarray, moves: np.ndarray, before: np.ndarray, after: np.ndarray, used: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at each place of many sequences at once.

    ``emitted`` is (sequences, places, labels); the messages that enter from both ends
    are ``before`` and ``after``. Places that are not ``used`` pass messages on unchanged.
    """
    ahead, back = np.empty_like(emitted), np.empty_like(emitted)
    for t in range(emitted.shape[1]):
        before = (before @ moves) * emitted[:, t]
        before /= before.sum(1, keepdims=True)
        ahead[:, t] = before
    for t in reversed(range(emitted.shape[1])):
        back[:, t] = after
        message = (emitted[:, t] * after) @ moves.T
        after = np.where(used[:, t, None], message / message.sum(1, keepdims=True), after)
    return ahead, back


class Field(NamedTuple):
    """Labels, weights of the features (table, label) and of moves (from, to)."""

    labels: list[str]
    table: np.ndarray
    moves: np.ndarray

    def emitted(self, found: np.ndarray) -> np.ndarray:
        total = self.table[found[:, 0]]
        for k in range(1, found.shape[1]):
            total = total + self.table[found[:, k]]
        return np.exp(total - total.max(1, keepdims=True)) + 1e-12

    def shares(self, words: Words) -> np.ndarray:
        """The expected share of each label among the words of every text."""
        counts = np.diff(words.first)
        blocks = -(-counts // BLOCK)
        first = np.cumsum(blocks) - blocks
        n, size, moves = int(blocks.sum()), len(self.labels), np.exp(self.moves)
        made = np.zeros((len(counts), size))
        if not n:
            return made
        owner = words.texts()
        place = np.arange(len(owner)) - words.first[owner] + first[owner] * BLOCK
        emitted = np.ones((n * BLOCK, size))
        emitted[place] = self.emitted(features(words))
        used = np.zeros(n * BLOCK, bool)
        used[place] = True
        emitted, used = emitted.reshape(n, BLOCK, size), used.reshape(n, BLOCK)
        whole = np.tile(np.eye(size), (n, 1, 1))  # what a block does to a message
        for t in range(BLOCK):
            step = (whole @ moves) * emitted[:, t, None, :]
            whole = np.where(used[:, t, None, None], step / step.sum((1, 2), keepdims=True), whole)
        before, after = np.ones((n, size)), np.ones((n, size))
        for k in range(1, int(blocks.max())):
            at = (first + k)[blocks > k]
            message = np.einsum("ni,nij->nj", before[at - 1], whole[at - 1])
            before[at] = message / message.sum(1, keepdims=True)
            at = (first + blocks - 1 - k)[blocks > k]
            message = np.einsum("nij,nj->ni", whole[at + 1], after[at + 1])
            after[at] = message / message.sum(1, keepdims=True)
        ahead, back = chain(emitted, moves, before, after, used)
        belief = (ahead * back).reshape(-1, size)[place]
        belief /= belief.sum(1, keepdims=True)
        full = np.flatnonzero(counts)
        made[full] = np.add.reduceat(belief, words.first[full]) / counts[full, None]
        return made


def fit_field(found: np.ndarray, marks: np.ndarray, labels: list[str]) -> Field:
    """Fit a field by gradient ascent on the likelihood of the marked words."""
    size = len(labels)
    length = min(SPAN, len(marks))
    n = len(marks) // length
    found, marks = found[:n * length], marks[:n * length]
    truth = np.eye(size)[marks]
    field = Field(labels, np.zeros((1 << TABLE_BITS, size)), np.zeros((size, size)))
    pace, pace_moves = np.full_like(field.table, 1e-8), np.full((size, size), 1e-8)
    pairs = truth.reshape(n, length, size)
    seen = np.einsum("nti,ntj->ij", pairs[:, :-1], pairs[:, 1:])
    for _ in range(STEPS):
        moves = np.exp(field.moves)
        emitted = field.emitted(found).reshape(n, length, size)
        ahead, back = chain(emitted, moves, np.ones((n, size)), np.ones((n, size)), np.ones((n, length), bool))
        belief = ahead * back
        belief /= belief.sum(2, keepdims=True)
        error = truth - belief.reshape(-1, size)
        slope = np.stack([sum(np.bincount(found[:, k], error[:, i], 1 << TABLE_BITS) for k in range(found.shape[1]))
                          for i in range(size)], axis=1) - 0.01 * field.table
        both = ahead[:, :-1, :, None] * moves * (emitted * back)[:, 1:, None, :]
        both /= both.sum((2, 3), keepdims=True)
        turn = seen - both.sum((0, 1)) - 0.1 * field.moves
        pace += slope ** 2
        pace_moves += turn ** 2
        field = field._replace(table=field.table + 0.3 * slope / np.sqrt(pace),
                               moves=field.moves + 0.3 * turn / np.sqrt(pace_moves))
    return field


def learn_field(docs: DataFrame, sample: int = SAMPLE) -> Field | None:
    """Learn from ``key``, ``text`` and ``mark`` (the language); None where no text is marked."""
    chosen = docs.filter(in_share(F.xxhash64("key"), sample, docs.count()))

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), letters, lower=True)
        found, made = features(words), []
        for a, b in zip(words.first, words.first[1:], strict=False):
            start = a + int(words.names[a] % U64(max(1, b - a - SPAN + 1))) if b > a else a
            made.append(found[start:min(b, start + SPAN)].tobytes())
        return pa.RecordBatch.from_arrays([batch.column("mark"), pa.array(made, pa.binary())], ["mark", "found"])

    table = per_piece(chosen, spans, "mark string, found binary").toPandas()
    rows = [np.frombuffer(bytes(x), np.int32).reshape(-1, 10) for x in table["found"]]
    if not sum(map(len, rows)):
        return None
    labels = sorted(set(table["mark"]))
    order = np.argsort(mix(np.arange(len(rows)).astype(U64) + U64(1)))
    marks = np.repeat([labels.index(table["mark"][i]) for i in order], [len(rows[i]) for i in order])
    return fit_field(np.concatenate([rows[i] for i in order]), marks, labels)


def predict_language(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "lang",
                     sample: int = SAMPLE) -> DataFrame:
    """One row per text: ``key``, held_out, lang_pred and score (the language's share of the words)."""
    ship_package()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.col(mark).alias("mark"))
    field = learn_field(docs.filter(F.col("mark").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("key"))),
                        sample)
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, model = split_words(batch.column("text"), letters, lower=True), sent.value
        names, scores = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
        if model:
            shares = model.shares(words)
            plain = np.append(0, np.cumsum(words.data[words.starts] < 128))[words.first]
            for i in np.flatnonzero(np.diff(words.first)).tolist():
                if plain[i + 1] > plain[i] or any(map(str.isalpha, batch.column("text")[i].as_py())):
                    names[i], scores[i] = model.labels[int(shares[i].argmax())], shares[i].max()
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names), pa.array(np.clip(scores, 0, 1))],
                                          ["key", "lang_pred", "score"])

    kind = docs.schema["key"].dataType.simpleString()
    return per_piece(docs.select("key", "text"), rows, f"key {kind}, lang_pred string, score double").select(
        F.col("key").alias(key), F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out"),
        "lang_pred", "score")
