"""Scoring documents with a small masked language model.

A network sees the two words on each side of a hidden word and predicts it.  The
sum of the log-probabilities of all words of a text, each hidden in turn, is its
pseudo-log-likelihood; text unlike the rest of the corpus scores low per word.

The network tells the most frequent words apart.  All others share a few numbers,
and each counts with its share of the number it has: its frequency in the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import checkpointed, in_small_batches

SIDE = 64  # a word's number is one of 64 classes and one of 64 places in it
RARE = 256
KNOWN = SIDE * SIDE - RARE - 1
WIDTH = 16
REACH = (-2, -1, 1, 2)
WORDS_AT_ONCE = 8192
LEARNED_AT_ONCE = 1024
MODELS_AT_ONCE = 16
COUNTED_AT_ONCE = 200_000
COMMON = 200_000  # words whose counts every task holds; those of all others are joined
LONGEST = 64

Weights = dict[str, np.ndarray]


def new_weights() -> Weights:
    """Small random weights, the same in every process."""
    rng = np.random.default_rng(0)
    shapes = {"word": (SIDE * SIDE, WIDTH), "side": (len(REACH), WIDTH), "class_": (WIDTH, SIDE), "class_bias": (SIDE,)}
    shapes |= {"given": (SIDE, WIDTH), "place": (WIDTH, SIDE), "place_bias": (SIDE, SIDE)}
    weights = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}
    weights["side"] += 1
    return weights


def packed(weights: Weights) -> bytes:
    return b"".join(weights[k].tobytes() for k in sorted(weights))


def unpacked(data: bytes) -> Weights:
    flat, out = np.frombuffer(data, np.float32), new_weights()
    at = 0
    for name in sorted(out):
        size = out[name].size
        out[name] = flat[at : at + size].reshape(out[name].shape).copy()
        at += size
    return out


@dataclass
class Vocabulary:
    """All words of a corpus with their counts."""

    known: dict[str, int]  # words with a number of their own, from 1 on
    common: dict[str, float]  # log(count + 1) of further frequent words
    log_sizes: np.ndarray  # of each shared number: log(words + different words + 1)
    counts: DataFrame  # word, n


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def numbered(texts: list[list[str]], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, two zeros before, between and behind them, and words per text."""
    ids, sizes = [0, 0], []
    for words in texts:
        ids.extend([known.get(w) or KNOWN + 1 + zlib.crc32(w.encode("utf-8", "replace")) % RARE for w in words])
        ids.extend((0, 0))
        sizes.append(len(words))
    return np.array(ids, np.int16), np.array(sizes)


def exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentials of logits, their sum in each row, and what was subtracted from the logits before."""
    most = logits.max()  # much faster than the largest of each row
    out = np.exp(logits - most)
    total = out @ np.ones(out.shape[1], out.dtype)
    if not total.all():
        most = logits.max(1)
        out = np.exp(logits - most[:, None])
        total = out.sum(1)
    return out, total, most


def softmax(logits: np.ndarray) -> np.ndarray:
    out, total, _ = exponentials(logits)
    out *= (1 / total)[:, None]
    return out


def log_share(logits: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax at one place of each row."""
    _, total, most = exponentials(logits)
    return logits[np.arange(len(index)), index] - most - np.log(total)


def forward(weights: Weights, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden layer and the logits of class and place for all words but the two at each end."""
    words, inner = weights["word"][ids], len(ids) - 4
    hidden = np.tanh(sum(weights["side"][k] * words[2 + r : 2 + r + inner] for k, r in enumerate(REACH)))
    group = ids[2:-2] // SIDE
    of_class = hidden @ weights["class_"] + weights["class_bias"]
    informed = hidden + weights["given"][group]
    return words, hidden, informed, of_class, informed @ weights["place"] + weights["place_bias"][group]


def log_likelihood(weights: Weights, ids: np.ndarray) -> np.ndarray:
    """Log-probability of each word given its neighbours; 0 for the zeros around texts."""
    out = np.zeros(len(ids))
    for start in range(0, len(ids) - 4, WORDS_AT_ONCE):
        part = ids[start : start + WORDS_AT_ONCE + 4]
        *_, of_class, of_place = forward(weights, part)
        real = part[2:-2]
        found = log_share(of_class, real // SIDE) + log_share(of_place, real % SIDE)
        out[start + 2 : start + 2 + len(real)] = np.where(real > 0, found, 0)
    return out


def learn(weights: Weights, memory: Weights, ids: np.ndarray, rate: float = 0.05) -> None:
    """One step of gradient descent on each stretch of words; rates shrink with the gradients seen so far."""
    for start in range(0, len(ids) - 4, LEARNED_AT_ONCE):
        part = ids[start : start + LEARNED_AT_ONCE + 4]
        words, hidden, informed, of_class, of_place = forward(weights, part)
        of_class, of_place = softmax(of_class), softmax(of_place)
        real = part[2:-2]
        row, group = np.arange(len(real)), real // SIDE
        of_class[row, group] -= 1
        of_place[row, real % SIDE] -= 1
        of_class[real == 0] = 0
        of_place[real == 0] = 0
        member = np.zeros((len(real), SIDE), np.float32)
        member[row, group] = 1
        to_informed = of_place @ weights["place"].T
        to_hidden = (of_class @ weights["class_"].T + to_informed) * (1 - hidden**2)
        to_words = np.zeros_like(words)
        for k, r in enumerate(REACH):
            to_words[2 + r : 2 + r + len(real)] += weights["side"][k] * to_hidden
        order = np.argsort(part, kind="stable")
        present, first = np.unique(part[order], return_index=True)
        slope = {
            "side": np.stack([np.einsum("ij,ij->j", to_hidden, words[2 + r : 2 + r + len(real)]) for r in REACH]),
            "class_": hidden.T @ of_class, "class_bias": of_class.sum(0), "given": member.T @ to_informed,
            "place": informed.T @ of_place, "place_bias": member.T @ of_place,
        }
        word_slope = np.add.reduceat(to_words[order], first)
        memory["word"][present] += word_slope**2
        weights["word"][present] -= rate * word_slope / np.sqrt(memory["word"][present] + 1e-6)
        for name, value in slope.items():
            memory[name] += value**2
            weights[name] -= rate * value / np.sqrt(memory[name] + 1e-6)


def learn_words(docs: DataFrame, common: int = COMMON) -> Vocabulary:
    """Count all words of the corpus.

    Tasks get the counts of at most ``common`` words; a smaller number only means
    that more counts are joined later.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words_of(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"word": object, "n": "int64"})

    counted = in_small_batches(docs).select("text").mapInPandas(count, "word string, n long")
    counts = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")))
    short = counts.where(F.length("word") <= LONGEST)
    top = short.orderBy(F.desc("n"), "word").limit(KNOWN).collect()
    known = {row.word: i + 1 for i, row in enumerate(top)}

    sizes = np.ones(RARE)
    number = F.pmod(F.crc32("word"), F.lit(RARE))
    for row in counts.groupBy(number.alias("number")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[row.number] += row.size
    for row in top:
        sizes[zlib.crc32(row.word.encode()) % RARE] -= row.n + 1

    level = F.floor(8 * F.log2("n"))  # a few hundred levels, whatever the corpus
    least, held = None, 0
    for row in sorted(short.groupBy(level.alias("level")).agg(F.count("n").alias("words")).collect(), reverse=True):
        held += row.words
        if held > common:
            break
        least = row.level
    frequent = short.where(level >= least).collect() if least is not None else []
    shares = {row.word: float(np.log(row.n + 1)) for row in frequent if row.word not in known}
    return Vocabulary(known, shares, np.log(sizes), counts)


def train(docs: DataFrame, known: dict[str, int], rounds: int = 2) -> Weights:
    """Fit the network to all documents.

    Each round takes another part of the documents.  Every partition goes on from
    the same weights, and the results are averaged, weighted by their words, a few
    at a time.
    """
    weights = new_weights()
    for turn in range(rounds):
        start = packed(weights)

        def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen, part = unpacked(start), 0, 0
            memory = {k: np.full_like(v, 1e-2) for k, v in own.items()}
            for frame in frames:
                texts, part = frame["text"].tolist(), int(frame["part"].iloc[0]) if len(frame) else part
                for at in range(0, len(texts), 64):
                    ids, sizes = numbered([words_of(t) for t in texts[at : at + 64]], known)
                    seen += int(sizes.sum())
                    learn(own, memory, ids)
            if seen:
                yield pd.DataFrame({"part": [part], "seen": [seen], "weights": [packed(own)]})

        def average(models: pd.DataFrame) -> pd.DataFrame:
            seen = models["seen"].to_numpy()
            total = sum(np.frombuffer(w, np.float32) * (s / seen.sum()) for w, s in zip(models["weights"], seen))
            return pd.DataFrame({
                "part": [models["part"].min() // MODELS_AT_ONCE], "seen": [seen.sum()], "weights": [total.astype(np.float32).tobytes()]
            })

        schema = "part long, seen long, weights binary"
        turns = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        models = checkpointed(turns.select("text", F.spark_partition_id().alias("part")).mapInPandas(fit, schema))
        parts = (models.agg(F.max("part")).first()[0] or 0) + 1
        while parts > 1:
            models = models.groupBy(F.floor(F.col("part") / MODELS_AT_ONCE)).applyInPandas(average, schema)
            parts = -(-parts // MODELS_AT_ONCE)
        if row := models.first():
            weights = unpacked(row.weights)
    return weights


def rare_words(words: list[str], known: dict[str, int], common: dict[str, float]) -> tuple[float, list[int]]:
    """The summed log(count + 1) of words that share a number, and hashes of those whose count is not at hand."""
    rare = [w for w in words if w not in known]
    found = [common.get(w, 0.0) for w in rare]
    rest = [xxhash.xxh64_intdigest(w.encode("utf-8", "replace"), 42) for w, share in zip(rare, found) if not share]
    return sum(found), [h - (h >> 63 << 64) for h in rest]


def with_likelihood(docs: DataFrame, words: Vocabulary, weights: Weights) -> DataFrame:
    """``docs`` without ``text``, but with ``n_words``, ``log_likelihood`` and ``per_word`` (replacing such columns).

    A word that the corpus of ``words`` lacks counts as if one such word were left for each shared number.
    """
    known, common, log_sizes = words.known, words.common, words.log_sizes

    @pandas_udf("n_words long, likelihood double, rest array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 64):
            split = [words_of(t) for t in texts.iloc[at : at + 64]]
            ids, sizes = numbered(split, known)
            likely = log_likelihood(weights, ids)
            shared = ids > KNOWN
            likely[shared] -= log_sizes[ids[shared] - KNOWN - 1]
            sums = np.append(0, np.cumsum(likely))
            ends = 2 + np.cumsum(sizes + 2) - 2
            shares, rest = zip(*[rare_words(w, known, common) for w in split])
            out.append(pd.DataFrame({"n_words": sizes, "likelihood": sums[ends] - sums[ends - sizes] + shares, "rest": rest}))
        return pd.concat(out) if out else pd.DataFrame({n: pd.Series(dtype=object) for n in ("n_words", "likelihood", "rest")})

    scored = in_small_batches(docs).withColumn("_scored", score("text")).drop("text")
    scored = checkpointed(scored.withColumn("_row", F.monotonically_increasing_id()))
    counts = words.counts.select(F.xxhash64("word").alias("_word"), F.log(F.col("n") + 1).alias("_share"))
    rest = scored.select("_row", F.explode("_scored.rest").alias("_word")).join(counts, "_word")
    found = scored.join(rest.groupBy("_row").agg(F.sum("_share").alias("_shares")), "_row", "left")
    total = F.col("_scored.likelihood") + F.coalesce("_shares", F.lit(0.0))
    found = found.withColumns({"n_words": F.col("_scored.n_words"), "log_likelihood": total})
    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return found.withColumn("per_word", per_word).drop("_scored", "_row", "_shares")


def scored_documents(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them.

    Texts that are null or have no word have 0 words, likelihood 0 and a null mean.
    """
    words = learn_words(docs, common)
    return with_likelihood(docs.select("doc_id", "text"), words, train(docs, words.known))


def score_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well every document fits the corpus, by masked word prediction."""
    return scored_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
