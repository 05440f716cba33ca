"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores have the largest sum (Viterbi),
found in a double-array trie over the pieces' bytes.  Characters that no piece
covers become byte pieces.  Words are searched all at once, position by
position, and each distinct word of a batch only once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import sentencepiece_model_pb2

from vagus.llm.blocks import in_small_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_AT_ONCE = 20_000  # counted with repeats
WORDS_KEPT = 100_000


@dataclass
class PieceModel:
    """Pieces with their log scores, and the trie that finds them.

    From state s, byte c leads to state t = base[s] + c if check[t] == s.
    ``piece[t]`` is the id of the piece that ends in state t, or -1.
    """

    scores: np.ndarray
    output: list[bytes]
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    unknown_score: float


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays base, check and piece of a trie over the given byte strings."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, number in pieces.items():
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][c]
        ends[node] = number
    size = 2 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    free = roomy = 257  # from here on, any byte leads to a state from a base above 0
    queue = [(0, 0)]
    for node, state in queue:
        piece[state] = ends[node]
        if not (keys := sorted(children[node])):
            continue
        while taken[free]:
            free += 1
        start = first = (free if len(keys) == 1 else max(free, roomy)) - keys[0]
        while any(taken[start + c] for c in keys):
            start += 1
        if start > first + 32:  # what lies before is too crowded for nodes with several children
            roomy = max(roomy, start + keys[0])
        if start + 512 > len(taken):
            more = len(taken)
            taken.extend(bytes(more))
            base, check, piece = (np.append(x, np.full(more, v, np.int32)) for x, v in ((base, 0), (check, -1), (piece, -1)))
        base[state] = start
        for c in keys:
            taken[start + c] = 1
            check[start + c] = state
            queue.append((children[node][c], start + c))
    return base, check, piece


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file.

    A unigram model has log scores.  A merge model lists its pieces by rank
    instead; rank r then counts as a frequency by Zipf's law, 1 / (r + 2.7).
    """
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    scores = np.array([p.score for p in proto.pieces], np.float64)
    normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    if proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE:
        weight = 1 / (2.7 - scores)
        total = math.log(weight[list(normal.values())].sum())
        scores = np.log(weight) - total
    return piece_model([p.piece for p in proto.pieces], scores, normal, {
        int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE
    })


def piece_model(names: list[str], scores: np.ndarray, normal: dict[str, int], byte_ids: dict[int, int]) -> PieceModel:
    """A model from piece names, their scores, the ids of ordinary pieces and those of the 256 bytes."""
    if len(byte_ids) < 256:
        raise ValueError("the model has no byte pieces; it can't restore every text")
    if any(SPACE in name.lstrip(SPACE) for name in normal):
        raise ValueError("a piece holds a space behind other characters; words can't be encoded one by one")
    output = [b""] * len(names)
    for name, i in normal.items():
        output[i] = name.replace(SPACE, " ").encode()
    for value, i in byte_ids.items():
        output[i] = bytes([value])
    arrays = double_array({output[i]: i for i in normal.values()})
    lowest = min(scores[i] for i in normal.values())
    return PieceModel(scores, output, np.array([byte_ids[b] for b in range(256)]), *arrays, lowest - UNKNOWN_PENALTY)


def matches(model: PieceModel, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in ``text`` as start, end and id; id -1 for a character that is no piece by itself.

    ``end`` says for each byte where its word ends.
    """
    start = np.flatnonzero(((text & 0xC0) != 0x80) & (np.arange(len(text)) < end))
    width = np.select([text[start] < 0x80, text[start] < 0xE0, text[start] < 0xF0], [1, 2, 3], 4)
    one = np.minimum(start + width, end[start])
    alone = np.zeros(len(start), bool)
    index, state, step = np.arange(len(start)), np.zeros(len(start), np.int64), 0
    found = []
    while len(index):
        onward = model.base[state] + text[start[index] + step]
        ok = (model.check[onward] == state) & (model.base[state] > 0)
        index, state, step = index[ok], onward[ok], step + 1
        hit = model.piece[state] >= 0
        stop = start[index] + step
        found.append((start[index[hit]], stop[hit], model.piece[state[hit]]))
        alone[index[hit & (stop == one[index])]] = True
        inside = stop < end[start[index]]
        index, state = index[inside], state[inside]
    lone = ~alone
    found.append((start[lone], one[lone], np.full(lone.sum(), -1)))
    return tuple(map(np.concatenate, zip(*found)))


def best_pieces(model: PieceModel, words: list[bytes]) -> list[bytes]:
    """The best piece ids of each word, as 32-bit integers; all words advance together, one position at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    begin, end, number = matches(model, text, np.repeat(starts + lengths, lengths + 1))
    depth = begin - np.repeat(starts, lengths + 1)[begin]
    order = np.argsort(depth, kind="stable")
    begin, end, number = begin[order], end[order], number[order]
    gain = np.where(number < 0, model.unknown_score, model.scores[number])
    best = np.full(len(text), -np.inf)
    best[starts] = 0
    came, with_id = np.zeros(len(text), np.int64), np.full(len(text), -1)
    cuts = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
    for low, high in zip(cuts[:-1], cuts[1:]):  # no two pieces of a round end at the same place
        total = best[begin[low:high]] + gain[low:high]
        goal = end[low:high]
        better = total > best[goal]
        goal = goal[better]
        best[goal], came[goal], with_id[goal] = total[better], begin[low:high][better], number[low:high][better]
    word, at = np.arange(len(words)), starts + lengths
    trail = []
    while len(word := word[inside := at > starts[word]]):
        at = at[inside]
        trail.append((word, came[at], at, with_id[at]))
        at = came[at]
    if not trail:
        return [b""] * len(words)
    word, begin, end, number = map(np.concatenate, zip(*trail))
    order = np.argsort(begin)
    word, begin, end, number = word[order], begin[order], end[order], number[order]
    count = np.where(number < 0, end - begin, 1)
    ids = np.repeat(number, count)
    as_bytes = np.flatnonzero(ids < 0)
    offset = np.arange(len(ids)) - np.repeat(np.cumsum(count) - count, count)
    ids[as_bytes] = model.byte_ids[text[(np.repeat(begin, count) + offset)[as_bytes]]]
    flat = ids.astype(np.int32).tobytes()
    stops = (4 * np.cumsum(np.bincount(np.repeat(word, count), minlength=len(words)))).tolist()
    return [flat[i:j] for i, j in zip([0, *stops], stops)]


def encode(model: PieceModel, texts: list[str | None]) -> list[np.ndarray | None]:
    """Piece ids of each text; null for null, none for an empty text.

    A space is put before the text and decoding takes it away again.
    """
    split = re.compile(" *[^ ]+| +").findall
    known: dict[str, bytes] = {}
    out: list[np.ndarray | None] = []
    waiting: list[tuple[int, list[str]]] = []

    def settle() -> None:
        new = [w for w in dict.fromkeys(w for _, words in waiting for w in words) if w not in known]
        known.update(zip(new, best_pieces(model, [w.encode("utf-8", "replace") for w in new])))
        for row, words in waiting:
            out[row] = np.frombuffer(b"".join([known[w] for w in words]), np.int32)
        waiting.clear()
        if len(known) > WORDS_KEPT:
            known.clear()

    held = 0
    for text in texts:
        out.append(None if text is None else np.zeros(0, np.int32))
        if text:
            words = split(" " + text)
            waiting.append((len(out) - 1, words))
            held += len(words)
            if held > WORDS_AT_ONCE:
                settle()
                held = 0
    if waiting:
        settle()
    return out


def decode(model: PieceModel, ids: list[np.ndarray | None]) -> list[str | None]:
    """The texts that piece ids stand for; bytes that are no UTF-8 become U+FFFD."""
    output = model.output
    return [
        None if row is None else b"".join([output[i] for i in row.tolist()])[1:].decode("utf-8", "replace") for row in ids
    ]


def with_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", to: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of its texts in column ``to``, replacing one of that name."""

    @pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(encode(model, texts.tolist()), dtype=object)

    return in_small_batches(docs).withColumn(to, encoded(text_col))


def with_text(docs: DataFrame, model: PieceModel, pieces_col: str = "pieces", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that its piece ids stand for in column ``to``."""

    @pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(decode(model, ids.tolist()), dtype=object)

    return docs.withColumn(to, decoded(pieces_col))


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, its ``pieces``, their number, and the text decoded from them."""
    model = load_pieces(model_path or default_model())

    @pandas_udf("pieces array<int>, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        ids = encode(model, texts.tolist())
        return pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "decoded": pd.Series(decode(model, ids), dtype=object)})

    found = in_small_batches(docs).select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")
    return found.withColumn("n_pieces", F.coalesce(F.size("pieces"), F.lit(0)))


def encode_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
