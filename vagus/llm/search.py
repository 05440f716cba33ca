"""Ranking all documents for each of many questions by the words they share.

Scores are dense matrix products: a tile of questions holds the weight of each of
their words, a tile of documents the impact of the same words, both as whole
numbers in double precision.  A tile has so few words that no sum can pass 2 ** 53,
so the products are exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import checkpointed, in_small_batches

# ASCII letters in lower case, digits and bytes of other characters as they are, everything else a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))
QUESTION_TERMS_AT_ONCE = 200_000
QUESTIONS_PER_TILE = 64
TERMS_PER_TILE = 4096  # times weights below 2 ** 16 and impacts below 2 ** 20: sums stay below 2 ** 48
DOCUMENTS_PER_TILE = 512
LOTS = 1024


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def question_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct ``item`` and ``term``."""

    @pandas_udf("array<binary>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(terms(t))) for t in texts], dtype=object)

    term = F.explode(found(F.col(text_col).cast("binary"))).alias("term")
    return in_small_batches(items).select(F.col(id_col).alias("item"), term).distinct()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """For every document ``n`` (its terms) and the numbers and frequencies of those that are ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, numbers, counts = [], [0], [], []
            for text in batch.column("data").to_pylist():
                words = terms(text)
                number, times = np.unique(np.array([known[w] for w in words if w in known], np.int32), return_counts=True)
                sizes.append(len(words))
                ends.append(ends[-1] + len(number))
                numbers.append(number)
                counts.append(times.astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (numbers, counts) if x]
            if lists:
                columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    return docs.mapInArrow(count, schema)


class Tile:
    """Some questions, the terms they have, and their best documents so far."""

    def __init__(self, questions: np.ndarray, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, most: int):
        """``owner`` is the place in ``questions`` that each of the terms belongs to."""
        self.questions, self.most = questions, most
        present, column = np.unique(term, return_inverse=True)
        self.column = np.full(int(present.max(initial=-1)) + 1, -1)
        self.column[present] = np.arange(len(present))
        self.weights = np.zeros((len(questions), len(present)))
        self.weights[owner, column] = weight[term]
        self.least = np.ones(len(questions), np.int64)
        self.best = [np.zeros(0, kind) for kind in (np.int64, np.int64, bool, np.int64)]  # place, score, no id, id

    def add(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Score some documents, given the row and impact of each of their terms."""
        inside = term < len(self.column)
        column = np.where(inside, self.column[np.where(inside, term, 0)], -1) if len(self.column) else np.full(len(term), -1)
        scores = np.zeros((len(self.questions), len(ids)), np.int64)
        for start in range(0, self.weights.shape[1], TERMS_PER_TILE):
            weights = self.weights[:, start : start + TERMS_PER_TILE]
            here = (column >= start) & (column < start + TERMS_PER_TILE)
            impacts = np.zeros((weights.shape[1], len(ids)))
            impacts[column[here] - start, row[here]] = impact[here]
            scores += (weights @ impacts).astype(np.int64)
        place, document = np.nonzero(scores >= self.least[:, None])
        found = (place, scores[place, document], unnamed[document], ids[document])
        place, score, nameless, named = (np.concatenate(x) for x in zip(self.best, found))
        order = np.lexsort((named, nameless, -score, place))
        rank = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        self.best = [x[order[rank < self.most]] for x in (place, score, nameless, named)]
        last = order[rank == self.most - 1]
        self.least[place[last]] = score[last]


def best_documents(rows: DataFrame, within: list[str], most: int) -> DataFrame:
    """The ``most`` best rows for each value of ``within``, with their ``rank``."""
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def ranked(docs: DataFrame, questions: pd.DataFrame, most: int) -> DataFrame:
    """The best documents for the questions of a table with columns ``number`` and ``term``."""
    vocabulary = sorted(set(questions["term"]))
    known = {t: i for i, t in enumerate(vocabulary)}
    counted = checkpointed(term_counts(docs, known))
    holding, total = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    found = np.zeros(len(vocabulary))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2 * holding + 2) / (2 * found + 1)))
    number, term = questions["number"].to_numpy(), questions["term"].map(known).to_numpy()
    order = np.argsort(number, kind="stable")
    number, term = number[order], term[order]
    asked = np.unique(number)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = []
        for start in range(0, len(asked), QUESTIONS_PER_TILE):
            part = asked[start : start + QUESTIONS_PER_TILE]
            own = slice(np.searchsorted(number, part[0]), np.searchsorted(number, part[-1], "right"))
            tiles.append(Tile(part, np.searchsorted(part, number[own]), term[own], weight, most))
        for whole in batches:
            for start in range(0, len(whole), DOCUMENTS_PER_TILE):
                batch = whole.slice(start, DOCUMENTS_PER_TILE)
                # Python's whole numbers, as these products can pass 64 bits
                length = np.array([100 - 50 + 50 * n * holding // total for n in batch.column("n").to_pylist()])
                lists = batch.column("terms")
                row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
                times = batch.column("counts").flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 20 * length[row])
                ids = batch.column("doc_id")
                named, unnamed = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
                for tile in tiles:
                    tile.add(row, lists.flatten().to_numpy(), impact, named, unnamed)
        for tile in tiles:
            place, score, unnamed, named = tile.best
            columns = [pa.array(tile.questions[place], pa.int64()), pa.array(named, pa.int64(), mask=unnamed), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])

    scored = counted.where("n > 0").select("doc_id", "n", "terms", "counts").mapInArrow(search, "number long, doc_id long, score long")
    lots = scored.withColumn("lot", F.spark_partition_id() % LOTS)
    return best_documents(best_documents(lots, ["number", "lot"], most).drop("rank"), ["number"], most).drop("lot")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 50, item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each of ``items``, by the terms that both have.

    Rare terms weigh more, repeated ones count less and less, and long documents
    need more of them.  Rows of ``items`` with the same id (or none) are one
    item with the terms of all.  Documents with equal scores rank by ascending
    ``doc_id``, those without an id last; repeated rows rank side by side.
    Documents that share no term with an item are not returned for it, so an item
    without terms has no rows.  Null texts have no terms.

    Items are searched some thousands at a time, and every document is scored for
    each.  Returns ``item_col``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    asked = checkpointed(question_terms(items, item_col, item_text))
    blocks = max(1, -(-asked.count() // QUESTION_TERMS_AT_ONCE))
    named = checkpointed(asked.select("item").distinct().withColumn("number", F.monotonically_increasing_id()))
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("data"))
    found = None
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        pairs = asked.alias("a").join(part.alias("p"), F.col("a.item").eqNullSafe(F.col("p.item"))).select("number", "term").toPandas()
        best = ranked(texts, pairs.assign(term=pairs["term"].map(bytes)), most)
        found = best if found is None else found.unionByName(best)
    return found.join(named, "number").select(F.col("item").alias(item_col), "rank", "doc_id", "score")


def search_items_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
