"""Language identification by prediction with partial matching.

Every language has a tree of byte contexts up to four bytes long.  A byte costs
the bits that the longest context which has seen it needs for it, plus those for
the escapes from longer contexts.  The language that codes a text in the fewest
bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import in_small_batches
from vagus.llm.toxicity import held_out

ORDER = 4
UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 20
SLOTS = 1 << 20


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts with the four before it, as one integer, and where texts begin.

    Zero bytes stand before a text.
    """
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(p) for p in parts])
    pad = bytes(ORDER)
    data = np.frombuffer(pad + pad.join(parts), np.uint8).astype(np.uint64)
    keys = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= data[ORDER - back : len(data) - back] << np.uint64(8 * back)
    begins = np.cumsum(sizes + ORDER) - sizes - ORDER
    real = np.ones(len(keys), bool)
    for back in range(ORDER):  # the padding between two texts is no byte of either
        gaps = begins[1:] - 1 - back
        real[gaps] = False
    return keys[real], np.cumsum(sizes) - sizes


class ContextTree:
    """Code lengths of one language from the counts of its five-byte grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for order in range(ORDER, -1, -1):
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            seen, inverse = np.unique(keys & mask, return_inverse=True)
            times = np.bincount(inverse, counts, len(seen))
            context, inverse = np.unique(seen >> np.uint64(8), return_inverse=True)
            distinct = np.bincount(inverse, minlength=len(context))
            total = np.bincount(inverse, times, len(context)) + distinct
            self.levels.append((mask, seen, -np.log2(times / total[inverse]), context, -np.log2(distinct / total)))

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each gram after the bytes before it."""
        cost, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for mask, seen, length, context, escape in self.levels:
            now = keys[open_] & mask
            at = np.minimum(np.searchsorted(seen, now), len(seen) - 1)
            known = seen[at] == now
            cost[open_[known]] += length[at[known]]
            open_, now = open_[~known], now[~known] >> np.uint64(8)
            at = np.minimum(np.searchsorted(context, now), len(context) - 1)
            known = context[at] == now
            cost[open_[known]] += escape[at[known]]
        cost[open_] += 8
        return cost


class LanguageModel:
    """The context trees of all languages, with a table of code lengths met before."""

    def __init__(self, trees: dict[str, ContextTree]) -> None:
        self.names = sorted(trees)
        self.trees = [trees[n] for n in self.names]
        self.keys: np.ndarray | None = None

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text; no text may be empty."""
        if self.keys is None:
            self.keys = np.full(SLOTS, ~np.uint64(0))
            self.costs = np.zeros((SLOTS, len(self.trees)), np.float32)
        keys, begins = grams(texts)
        slot = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != keys)
        new = np.unique(keys[missing])
        costs = np.stack([tree.bits(new) for tree in self.trees], 1).astype(np.float32)
        place = (new * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        self.keys[place], self.costs[place] = new, costs
        out = self.costs[slot]
        missing = missing[self.keys[slot[missing]] != keys[missing]]  # two new grams in one slot
        out[missing] = costs[np.searchsorted(new, keys[missing])]
        clash = np.flatnonzero(self.keys[slot] != keys)  # a new gram took the slot of a known one
        if len(clash := np.setdiff1d(clash, missing, assume_unique=True)):
            again, inverse = np.unique(keys[clash], return_inverse=True)
            out[clash] = np.stack([tree.bits(again) for tree in self.trees], 1)[inverse]
        return np.add.reduceat(out.astype(np.float64), begins)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its probability, all languages being equally likely before."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows, held = [], 0
        for row, text in enumerate([*texts, None]):
            if row < len(texts) and text and any(map(str.isalpha, text)):
                rows.append(row)
                held += len(text)
            if rows and (held > BYTES_AT_ONCE or row == len(texts)):
                bits = self.lengths([texts[r] for r in rows])
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for r, b, s in zip(rows, best, share):
                    names[r], scores[r] = self.names[b], float(s)
                rows, held = [], 0
        return names, scores


def train_languages(docs: DataFrame, most_grams: int = 400_000) -> LanguageModel | None:
    """Context trees from the columns ``text`` and ``lang`` of all ``docs``; None if there is nothing to learn.

    Every byte of every document counts.  The trees keep the ``most_grams``
    five-byte grams that are most frequent within their language.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[str]] = {}
        size: dict[str, int] = {}

        def flush(lang: str) -> pd.DataFrame:
            keys, times = np.unique(grams(held.pop(lang))[0], return_counts=True)
            size[lang] = 0
            return pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": times})

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                held.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] > 4 * BYTES_AT_ONCE:
                    yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    labelled = in_small_batches(docs).where("lang is not null and text != ''").select("lang", "text")
    counts = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not sizes:
        return None
    size = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])[F.col("lang")]
    top = counts.orderBy(F.desc(F.col("n") / size), "lang", "gram").limit(most_grams).toPandas()
    return LanguageModel({
        lang: ContextTree(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy(float))
        for lang, part in top.groupby("lang")
    })


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of each whole text, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0.  Of languages
    that need equally many bits, the first by name is predicted.
    """

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist()) if model else ([UNKNOWN] * len(texts), [0.0] * len(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = in_small_batches(docs).withColumn("_language", predict("text"))
    return found.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document; learns from those not held out."""
    model = train_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def predict_languages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return predicted_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
