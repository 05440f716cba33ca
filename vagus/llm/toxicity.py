"""Toxicity scores learned from many weak voters.

Each voter, a small word list or a pattern, looks at every document.  Where some
documents are labelled, further word lists come from them, in any language.
A generative model of their votes estimates how often each voter fires on toxic
and on clean text and which voters merely repeat each other.  Its posterior
labels then train a linear classifier on words, which scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import checkpointed, in_small_batches

# Words by which a voter recognizes hostile language; one voter per line.
WORD_VOTERS = {
    "stupidity": "idiot idiots moron morons imbecile stupid dumb dumbass brainless retard",
    "failure": "loser losers failure nobody",
    "worth": "worthless useless",
    "pity": "pathetic pitiful laughable",
    "dirt": "trash garbage filth filthy",
    "vermin": "scum vermin parasite parasites cockroach",
    "disgust": "disgusting revolting repulsive vile",
    "ridicule": "clown clowns buffoon freak freaks",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole crap",
    "german": "arschloch dummkopf schwachkopf vollidiot trottel abschaum",
    "french": "connard connasse salope abruti crétin ordure",
    "spanish": "idiota estúpido imbécil gilipollas cabrón escoria",
}
# Phrases that address or threaten a reader.
PATTERN_VOTERS = {
    "threat": r"\b(?:i will|i'll|gonna) (?:kill|hurt|beat) you\b",
    "wish": r"\b(?:go die|drop dead|kill yourself|hope you die)\b",
    "command": r"\bshut (?:the \w+ )?up\b",
    "hate": r"\bi (?:hate|despise) (?:you|them)\b",
}
# Words after which the patterns are worth a look.
PATTERN_WORDS = {b"you", b"yourself", b"die", b"dead", b"shut", b"them"}
# A-Z in lower case, other letters beyond ASCII as they are, everything else a space.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))
EM_ROUNDS = 50
LEARNED_VOTERS = 4
COUNTED_AT_ONCE = 200_000
GUESSED = 0.1  # what a document counts whose label comes from votes, where others have a known one


def word_set(text: bytes | None) -> set[bytes]:
    """The distinct words of a UTF-8 text."""
    return set((text or b"").translate(LETTERS).split())


def voter_bits(text: bytes | None, words: dict[bytes, int], pattern: re.Pattern) -> int:
    """The voters that fire on a text, as bits: word lists first, then patterns."""
    bits, present = 0, word_set(text)
    for word in words.keys() & present:
        bits |= 1 << words[word]
    if PATTERN_WORDS & present:
        for found in pattern.finditer(text.lower()):
            bits |= 1 << (len(WORD_VOTERS) + found.lastindex - 1)
    return bits


def label_model(votes: np.ndarray, counts: np.ndarray, truth: np.ndarray | None = None) -> np.ndarray:
    """Posterior probability of toxicity for each distinct row of 0/1 votes.

    Fits how often each voter fires given the true label by expectation
    maximization.  Rows whose label is known have it in ``truth``, the others nan;
    the result says what the votes alone tell.  A voter knows few languages, so
    silence counts only where all voters are silent.  Voters whose votes still go together within the clean and the
    toxic documents are correlated; each vote then counts by one over one plus the
    sum of its squared correlations to others, so that copies of a voter share a vote.
    """
    total, weight = counts.sum(), np.ones(votes.shape[1])
    truth = np.full(len(votes), np.nan) if truth is None else truth
    silent = ~votes.any(1)
    posterior = np.where(silent, 0.02, 0.9)
    for part in range(2):
        for _ in range(EM_ROUNDS):
            label = np.where(np.isnan(truth), posterior, truth)
            toxic, clean = label * counts, (1 - label) * counts
            prior = (toxic.sum() + 1) / (total + 2)
            given_toxic = (toxic @ votes + 0.1) / (toxic.sum() + 1)
            given_clean = (clean @ votes + 0.01) / (clean.sum() + 1)
            given_toxic = np.maximum(given_toxic, given_clean)  # a vote never speaks for a clean text
            silence = (toxic[silent].sum() + 0.1) / (toxic.sum() + 1) / (clean[silent].sum() + 0.1) * (clean.sum() + 0.2)
            odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(given_toxic / given_clean))
            odds += np.where(silent, min(np.log(silence), 0), 0)
            posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if part == 0:
            label = np.where(np.isnan(truth), posterior, truth)
            residual = votes - (label[:, None] * given_toxic + (1 - label)[:, None] * given_clean)
            residual -= counts @ residual / total
            covariance = (residual * counts[:, None]).T @ residual / total
            rate = counts @ votes / total
            spread = np.sqrt(rate * (1 - rate) + 1 / total)
            linked = (covariance / np.outer(spread, spread)) ** 2
            weight = 1 / (1 + linked.sum(1) - np.diag(linked))
    return posterior


def logistic(rows: list[list[int]], labels: np.ndarray, repeats: np.ndarray, size: int, penalty: float = 0.5) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression on probabilistic labels; the last one is the constant.

    Each row lists the features it has, of ``size``, and stands for as many equal
    ones as ``repeats`` says.  Newton steps are solved by conjugate gradients, so
    the cost grows with the features present, not with all there are.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    column = np.concatenate([[*r, size] for r in rows]).astype(np.int64)
    ridge = np.append(np.full(size, penalty), 1e-6)

    def fit(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[column], len(rows))

    def back(values: np.ndarray) -> np.ndarray:
        return np.bincount(column, values[row], size + 1)

    weights = np.zeros(size + 1)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-np.clip(fit(weights), -30, 30)))
        curve = repeats * np.maximum(fitted * (1 - fitted), 1e-9)
        rest = back(repeats * (labels - fitted)) - ridge * weights
        scale = back(curve) + ridge
        step, ahead, size_before, goal = np.zeros(size + 1), np.zeros(size + 1), 1.0, 1e-12 * (rest @ (rest / scale))
        for _ in range(500):
            near = rest / scale
            now = rest @ near
            if now <= goal:
                break
            ahead = near + ahead * (now / size_before)
            bent = back(curve * fit(ahead)) + ridge * ahead
            step += ahead * (now / (ahead @ bent))
            rest = rest - bent * (now / (ahead @ bent))
            size_before = now
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    """Word weights and the constant of the linear classifier."""

    weights: dict[bytes, float]
    constant: float

    def score(self, text: bytes | None) -> float:
        words = self.weights.keys() & word_set(text)
        return float(1 / (1 + np.exp(-self.constant - sum(self.weights[w] for w in sorted(words)))))


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labelled documents that are not held out, one row for each."""
    return labels.where("toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def telling_words(docs: DataFrame, labels: DataFrame) -> list[bytes]:
    """Words that mark toxic texts, whatever their language, the surest first.

    Counts the words of all ``docs`` with a row in ``labels`` (``doc_id`` and
    ``toxic``, 1 or 0) that are not held out, and those of equal texts once.  A word is taken if the toxic share of
    the documents that have it is at least three times that of all documents (or
    half way from that to 1, if this is less), and if chance would bring less than
    one such word in the whole vocabulary by Chernoff's bound.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        toxic: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            rows = pd.DataFrame({"word": list(seen), "n": list(seen.values()), "toxic": [toxic[w] for w in seen]})
            seen.clear()
            toxic.clear()
            return rows.astype({"word": object, "n": "int64", "toxic": "int64"})

        for frame in frames:
            for text, label in zip(frame["data"], frame["toxic"]):
                words = word_set(text) | {b""}  # the empty word counts the documents
                seen.update(words)
                if label:
                    toxic.update(words)
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    codes = docs.select("doc_id", F.xxhash64("text").alias("code")).join(known_labels(labels), "doc_id")
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).drop("code")
    labelled = in_small_batches(docs).select("doc_id", F.col("text").cast("binary").alias("data")).join(distinct, "doc_id")
    counts = checkpointed(
        labelled.select("data", "toxic")
        .mapInPandas(count, "word binary, n long, toxic long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )
    every = counts.where(F.length("word") == 0).first()
    if not every or not 0 < every.toxic < every.n:
        return []
    base = every.toxic / every.n
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = F.col("n") * (share * F.log(share / base) + clean)
    found = counts.where((F.length("word") > 0) & (share >= min(3 * base, (1 + base) / 2))).withColumn("surprise", surprise)
    return [bytes(r.word) for r in found.where(F.col("surprise") > float(np.log(counts.count()))).orderBy(F.desc("surprise"), "word").collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = 20_000) -> ToxicityModel:
    """Fit the label model on the votes of all ``docs`` and the classifier on a sample of them.

    With ``labels``, the words that tell toxic documents apart are dealt out to
    further voters, and both models start from the labels that are known.  The
    votes of every document are counted.  The classifier sees about ``sample_rows``
    documents, half of them with votes if there are as many, chosen by a hash of
    their text, and weighs all words that are at least three times as frequent in
    toxic as in other documents and occur in three toxic ones.
    """
    words = {w.encode(): i for i, line in enumerate(WORD_VOTERS.values()) for w in line.split()}
    pattern = re.compile("|".join(f"({p})" for p in PATTERN_VOTERS.values()).encode())
    fixed = len(WORD_VOTERS) + len(PATTERN_VOTERS)
    voters = fixed + LEARNED_VOTERS
    known = docs.select("doc_id", F.lit(None).cast("int").alias("toxic")).limit(0) if labels is None else known_labels(labels)
    if labels is not None:
        learned = [w for w in telling_words(docs, labels) if w not in words]
        words |= {w: fixed + i % LEARNED_VOTERS for i, w in enumerate(learned)}

    @pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([voter_bits(t, words, pattern) for t in texts], dtype="int32")

    data = F.col("text").cast("binary")
    voted = in_small_batches(docs).select("doc_id", vote(data).alias("bits")).join(known, "doc_id", "left")
    tally = voted.groupBy("bits", "toxic").count().toPandas()  # at most 3 * 2 ** voters rows; the number of voters is fixed
    if tally.empty:
        return ToxicityModel({}, -5.0)
    votes = (tally["bits"].to_numpy()[:, None] >> np.arange(voters) & 1).astype(float)
    counts = tally["count"].to_numpy(float)
    posterior = label_model(votes, counts, tally["toxic"].to_numpy(float, na_value=np.nan))

    fired = counts[tally["bits"] > 0].sum()
    share_fired = min(1.0, sample_rows / 2 / max(1.0, fired))
    share_silent = min(1.0, sample_rows / 2 / max(1.0, counts.sum() - fired))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    guess = dict(zip(tally["bits"].tolist(), posterior.tolist()))

    @pandas_udf("label double, words array<string>")
    def drawn(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        """Label and vocabulary of the texts in the sample; nulls for the others."""
        rows = []
        for text, at in zip(texts, draws):
            bits = voter_bits(text, words, pattern)
            taken = at < (share_fired if bits else share_silent)
            rows.append((guess[bits], sorted(w.decode("utf-8", "replace") for w in word_set(text))) if taken else (None, None))
        return pd.DataFrame(rows, columns=["label", "words"]).astype({"label": "float64"})

    drawn = drawn.asNondeterministic()  # else the filter below calls it a second time
    sample = checkpointed(
        docs.where(draw < max(share_fired, share_silent))
        .select("doc_id", drawn(data, draw).alias("d"))
        .where("d.label is not null")
        .join(known, "doc_id", "left")
        .select(
            F.coalesce(F.col("toxic").cast("double"), "d.label").alias("label"),
            F.when(F.col("toxic").isNull(), 1.0 if labels is None else GUESSED).otherwise(1.0).alias("weight"),
            "d.words",
        )
    )
    toxic_share = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    base = sample.agg(toxic_share).first()[0]
    if not base:
        return ToxicityModel({}, -5.0)
    chosen = [
        row.word
        for row in sample.select("label", "weight", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(toxic_share.alias("share"), F.sum("label").alias("toxic"))
        .where((F.col("share") / (1 - F.col("share") + 1e-9) >= 3 * base / (1 - base + 1e-9)) & (F.col("toxic") >= 3))
        .orderBy("word")
        .collect()  # no more words than the sample has
    ]
    place = {w: i for i, w in enumerate(chosen)}

    @pandas_udf("array<int>")
    def numbers(words: pd.Series) -> pd.Series:
        return pd.Series([sorted(place[w] for w in found if w in place) for found in words], dtype=object)

    rows = sample.groupBy(numbers("words").alias("words")).agg(toxic_share.alias("toxic"), F.sum("weight").alias("n"))
    features, shares, repeats = [], [], []
    for row in rows.toLocalIterator():  # no more rows than the sample has
        features.append(row.words)
        shares.append(row.toxic)
        repeats.append(row.n)
    weights = logistic(features, np.array(shares), np.array(repeats, float), len(chosen))
    return ToxicityModel({w.encode(): float(x) for w, x in zip(chosen, weights)}, float(weights[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, to: str = "score") -> DataFrame:
    """``docs`` with a score from 0 (clean) to 1 (toxic) of the whole text in column ``to``.

    Null and empty texts get the score of a text without any known word.
    """

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return in_small_batches(docs).withColumn(to, score(F.col("text").cast("binary")))


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed quarter of all ids, which no model learns from.  Null ids are not part of it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame | None = None, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document."""
    model = train_toxicity(docs.where(~held_out()), labels)
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame | None = None, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    model = train_toxicity(docs, labels)
    name = "_toxicity_score"
    return with_toxicity(docs, model, name).where(F.col(name) < threshold).drop(name)


def score_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the votes on three quarters of them and their labels."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
