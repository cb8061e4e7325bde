"""Encode texts into sampled sequences of vocabulary pieces, and decode them again.

A text has many segmentations into pieces of a SentencePiece vocabulary. This
encoder draws one at random, in proportion to the product of its pieces' weights:
a forward pass over the lattice of pieces sums the weights of all ways to each
place, and a backward pass draws the pieces from the end (forward filtering,
backward sampling). The random numbers depend on the row's key and the place in the
text alone, so a rerun, on any number of machines, gives the same pieces.

The vocabulary file orders its pieces by merge rank. The weight of a piece falls
with its rank as word frequencies do, to the power ``alpha``: 0 draws evenly, and
large values approach the likeliest segmentation.

Pieces work on the text's own bytes, with a space for the word mark, and single
bytes are pieces too. So every text has an encoding and decoding gives it back
exactly, white space and rare characters included. No piece crosses from a word to
the space after it; words are cut after ``LONGEST`` bytes.

Null texts have null pieces, empty texts an empty list. Rows that repeat a key and a
text get the same pieces.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import pack, unpack
from pressroom.llm.words import U64, mix, name_spans, per_piece, text_bytes
from pressroom.session import ship_package

LONGEST = 64
#: Bytes that tell whether a longer piece can begin at a place.
HEAD = 4
#: Text bytes encoded at once. The lattices of frequent words are shared within them.
PIECE = 1 << 19
GOLDEN = U64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Piece names in order with their ids and weights, and the bytes of every id.

    ``seen`` tells which names there may be, and ``reach`` how long a piece with given first bytes may be.
    """

    names: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    reach: np.ndarray
    longest: int
    content: list[bytes]


def load_vocabulary(path: str | None = None, alpha: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    content = []
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            content.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            content.append(b"")
        else:
            content.append(piece.replace("▁", " ").encode())
    ranks = np.argsort(np.argsort([-model.get_score(i) - 1e9 * (len(content[i]) > 1) for i in range(len(model))]))
    # single characters stand both as a piece and as a byte: the later id, the character, is used
    last = {piece: i for i, piece in enumerate(content) if piece}
    data = np.frombuffer(b"".join(last), np.uint8)
    ends = np.cumsum([len(p) for p in last])
    names = name_spans(data, ends - [len(p) for p in last], ends)
    order, ids = np.argsort(names), np.array([*last.values()])
    seen = np.zeros(1 << 22, bool)
    seen[(names >> U64(42)).astype(np.int64)] = True
    reach = np.full(1 << 20, HEAD, np.uint8)
    np.maximum.at(reach, _heads(data)[ends - [len(p) for p in last]], np.minimum([len(p) for p in last], 255))
    # a factor for each byte keeps sums over a word within the range of doubles and changes no share
    weights = (ranks[ids] + 10.0) ** -alpha * np.exp(2.0 * np.array([len(p) for p in last]))
    return Vocabulary(names[order], ids[order].astype(np.int32), weights[order], seen, reach, max(map(len, last)), content)


def _heads(data: np.ndarray) -> np.ndarray:
    """A number below 2 ** 20 for the HEAD bytes from each place."""
    padded = np.zeros(len(data) + HEAD, np.uint8)
    padded[:len(data)] = data
    fours = np.ndarray(len(data), np.uint32, padded, strides=(1,))
    return ((fours * np.uint32(0x9E3779B1)) >> np.uint32(12)).astype(np.int64)


def _look_up(names: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``names`` are pieces, and their places in the vocabulary."""
    maybe = np.flatnonzero(vocabulary.seen[(names >> U64(42)).astype(np.int64)])
    row = np.minimum(np.searchsorted(vocabulary.names, names[maybe]), len(vocabulary.names) - 1)
    good = vocabulary.names[row] == names[maybe]
    return maybe[good], row[good]


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: with the spaces before them, at texts' borders, and after LONGEST bytes."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins[1:-1] |= (data[1:] == 32) & (data[:-1] != 32)
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts)
    long = np.flatnonzero(sizes > LONGEST)
    more = [np.arange(s + LONGEST, s + n, LONGEST) for s, n in zip(starts[long], sizes[long], strict=True)]
    return np.sort(np.concatenate([starts, *more])) if more else starts


def sample_pieces(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, vocabulary: Vocabulary
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The sampled piece ids of all texts in order, and where each text's begin."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    units = _units(data, offsets)
    starts, sizes = units[:-1], np.diff(units)
    # the lattice of each different word is built once
    _, where, which = np.unique(name_spans(data, starts, units[1:]), return_index=True, return_inverse=True)
    begin, size = starts[where], sizes[where]
    node = np.cumsum(size + 1) - size - 1  # the first of each word's size + 1 places
    length = np.arange(1, min(vocabulary.longest, LONGEST) + 1)
    froms, tos, ids, weights = [], [], [], []
    every = np.arange(256)
    single = _look_up(name_spans(every.astype(np.uint8), every, every + 1), vocabulary)[1]
    place = np.repeat(np.arange(len(size)), size)
    inner = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size)
    far = vocabulary.reach[_heads(data)[begin[place] + inner]]
    for k in length:
        fits = (inner + k <= size[place]) & (far >= k)
        place, inner, far = place[fits], inner[fits], far[fits]
        if not len(place):
            break
        at = begin[place] + inner
        if k == 1:  # every byte is a piece
            maybe, row = np.arange(len(at)), single[data[at]]
        else:
            maybe, row = _look_up(name_spans(data, at, at + k), vocabulary)
        froms.append(node[place[maybe]] + inner[maybe])
        tos.append(froms[-1] + k)
        ids.append(vocabulary.ids[row])
        weights.append(vocabulary.weights[row])
    froms, tos, ids, weights = map(np.concatenate, (froms, tos, ids, weights))
    # forward: all words at once, one place after another
    total = np.zeros(int(node[-1] + size[-1] + 1))
    total[node] = 1
    depth = np.zeros(len(total), np.int64)
    depth[:] = np.arange(len(total)) - np.repeat(node, size + 1)
    order = np.argsort(tos, kind="stable")  # a few ascending runs, which merge fast
    order = order[np.argsort(depth[tos[order]].astype(np.uint8), kind="stable")]
    froms, tos, ids, weights = froms[order], tos[order], ids[order], weights[order]
    cuts = np.searchsorted(depth[tos], np.arange(1, int(size.max()) + 2))
    share = np.empty(len(tos))
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            share[a:b] = total[froms[a:b]] * weights[a:b]
            heads = np.flatnonzero(np.diff(tos[a:b], prepend=-1))
            total[tos[a:b][heads]] = np.add.reduceat(share[a:b], heads)
    share /= total[tos]  # each place's shares add up to one
    order = np.argsort(2.0 * tos - share)  # the likeliest piece of each place comes first
    froms, tos, ids, share = froms[order].astype(np.int32), tos[order], ids[order], share[order]
    sums = np.cumsum(share)
    heads = np.searchsorted(tos, np.arange(len(total))).astype(np.int32)
    first = np.append(share, 1.0)[heads]
    inner = depth[froms] > 0
    # backward: every word of the texts draws its own last piece, then the one before it
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    with np.errstate(over="ignore"):
        seed = seeds[text] + (starts - offsets[text]).astype(U64) * GOLDEN
    at, base = (node[which] + size[which]).astype(np.int32), (starts - node[which]).astype(np.int32)
    made = np.full(len(data), -1, np.int32)
    while len(at):
        with np.errstate(over="ignore"):
            seed = mix(seed + GOLDEN)
        draw = (seed >> U64(11)).astype(np.float64) * 2.0 ** -53
        edge = heads[at]
        rare = np.flatnonzero(draw >= first[at])
        if len(rare):
            head = edge[rare]
            found = np.searchsorted(sums, sums[head] - share[head] + draw[rare], "right")
            found = np.minimum(found, len(tos) - 1)
            edge[rare] = np.where(tos[found] == at[rare], found, head)  # rounding may lead past the last one
        came = froms[edge]
        made[base + came] = ids[edge]
        more = np.flatnonzero(inner[edge])
        at, base, seed = came[more], base[more], seed[more]
    chosen = np.flatnonzero(made >= 0)
    return made[chosen], np.searchsorted(chosen, offsets)


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
           pieces: str = "pieces") -> DataFrame:
    """``docs`` with the column ``pieces`` of sampled piece ids."""
    ship_package()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = docs.columns
    packed = pack(docs)
    packed = packed.select("row", F.xxhash64(F.col("row")[key]).alias("seed"), F.col("row")[text].cast("string").alias("text"))
    row = packed.schema["row"].dataType.simpleString()

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        seeds = batch.column("seed").to_numpy().view(U64)
        ids, first = sample_pieces(data, offsets, seeds, sent.value)
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids),
                                         mask=batch.column("text").is_null())
        return pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "pieces"])

    return unpack(per_piece(packed, rows, f"row {row}, pieces array<int>", PIECE), columns, **{pieces: F.col("pieces")})


def decode(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its pieces stand for."""
    ship_package()
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary.content)

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        ids = pa.ListArray.from_arrays(lists.offsets, pa.array(sent.value, pa.binary()).take(lists.values), mask=lists.is_null())
        return pc.binary_join(ids, pa.scalar(b"", pa.binary())).cast(pa.string())

    return encoded.withColumn(text, join(F.col(pieces)))
