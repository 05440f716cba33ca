"""Removing passages that occur earlier in a corpus, found with suffix arrays.

Two equal passages of LENGTH bytes hold the same anchor: the run of GRAM bytes
with the smallest hash in them.  Every document is cut into regions whose
passages share an anchor.  Regions with an anchor that occurs elsewhere are dealt
out so that equal passages meet, and the suffix array of each lot, with the
common prefixes of neighbouring suffixes, tells which passages are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import checkpointed, in_small_batches, split_join

LENGTH = 100
GRAM = 32
BYTES_AT_ONCE = 1 << 17
REGIONS_IN_LOT = 2000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTOR = np.uint64(0xD1342543DE82EF95)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For each position, that byte and the seven behind it as one integer, the first byte highest."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = (out << np.uint64(8 * step)) | np.append(out[step:], np.zeros(step, np.uint64))
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """A hash of each integer."""
    out = (values ^ (values >> np.uint64(32))) * MIX
    return (out ^ (out >> np.uint64(29))) * FACTOR


def gram_hashes(eight: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, from the hashes of eight bytes each."""
    size = len(eight) - GRAM + 8
    out = eight[:size].copy()
    for step in range(8, GRAM, 8):
        out = out * MIX + eight[step : step + size]
    return mixed(out)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, for at least ``size`` places."""
    back = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return np.cumprod(np.full(size, FACTOR)), np.cumprod(np.full(size, back))


def regions(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut texts into regions: anchor hash, content hash, text number, start, and number of passages.

    The passages of a region start at consecutive bytes.  Texts shorter than
    LENGTH have none.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    eight = mixed(eight_bytes(data))
    gram = gram_hashes(eight)
    low = np.uint64((1 << 24) - 1)
    least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
    width, goal = 1, LENGTH - GRAM + 1
    while width < goal:
        step = min(width, goal - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = np.repeat(np.arange(len(texts)), sizes)
    start = np.flatnonzero(np.arange(len(owner)) + LENGTH <= (begins + sizes)[owner])
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = (least[start] & low).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner[start], prepend=-1) != 0))
    count = np.diff(np.append(new, len(start)))
    first, anchor = start[new], anchor[new]
    power, inverse = powers(1 << max(18, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(eight * power[: len(data)]))
    stop = first + count + LENGTH - 1 - 7
    content = mixed((sums[stop] - sums[first]) * inverse[first]) ^ (count.astype(np.uint64) * MIX)
    number = owner[first]
    return gram[anchor].view(np.int64), content.view(np.int64), number, first - begins[number], count


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The suffixes of a byte array in order, right to a depth of at least LENGTH bytes.

    Only suffixes smaller than their successors are sorted directly.  Scanning the
    buckets of first bytes from the smallest on then puts every other suffix
    behind the one that follows it in the text.
    """
    size = len(data)
    change = np.flatnonzero(np.diff(data.astype(np.int16)) != 0)
    following = np.searchsorted(change, np.arange(size))
    rises = np.append(data[change + 1] > data[change], False)
    smaller = rises[following]
    direct = np.flatnonzero(smaller)
    eight = np.append(eight_bytes(data), np.zeros(LENGTH + 8, np.uint64))
    direct = direct[np.lexsort([eight[direct + k] for k in range(8 * (LENGTH // 8), -1, -8)])]
    edges = np.append(0, np.cumsum(np.bincount(data, minlength=256)))
    order = np.empty(size, np.int64)
    filled = edges[:-1].copy()
    of_direct = np.append(0, np.cumsum(np.bincount(data[direct], minlength=256)))
    order[filled[data[-1]]] = size - 1
    filled[data[-1]] += 1
    for c in np.unique(data).tolist():
        begin, end = edges[c], edges[c + 1]
        front = order[begin : filled[c]]
        while len(front):
            front = front[front > 0] - 1
            front = front[data[front] == c]
            order[filled[c] : filled[c] + len(front)] = front
            filled[c] += len(front)
        order[filled[c] : end] = direct[of_direct[c] : of_direct[c + 1]]
        before = order[begin:end]
        before = before[before > 0] - 1
        before = before[data[before] > c]
        letters = data[before]
        before = before[np.argsort(letters, kind="stable")]
        counts = np.bincount(letters, minlength=256)
        at = 0
        for letter in np.flatnonzero(counts).tolist():
            n = counts[letter]
            order[filled[letter] : filled[letter] + n] = before[at : at + n]
            filled[letter] += n
            at += n
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, counted up to LENGTH."""
    eight = np.append(eight_bytes(data), np.zeros(LENGTH + 8, np.uint64))
    shared = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for depth in range(0, LENGTH, 8):
        differ = eight[order[open_] + depth] ^ eight[order[open_ - 1] + depth]
        for k in range(8):
            shared[open_] += (differ >> np.uint64(56 - 8 * k)) == 0
        open_ = open_[differ == 0]
    return np.minimum(shared, LENGTH)


def repeats(texts: list[bytes], age: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages of regions, grouped by content: region, offset, whether an older equal one exists, and a digest.

    ``age`` ranks the regions; of equal passages the one in the lowest region is the oldest.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = suffix_array(data)
    order = order[order + LENGTH <= (begins + sizes)[owner[order]]]
    groups = np.flatnonzero(np.append(True, common_prefixes(data, order)[1:] < LENGTH))
    region, offset = owner[order], order - begins[owner[order]]
    rank = age[region] * (2 * LENGTH) + offset
    oldest = np.repeat(np.minimum.reduceat(rank, groups), np.diff(np.append(groups, len(order))))
    eight = mixed(eight_bytes(data))
    digest = np.zeros(len(order), np.uint64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        digest = digest * FACTOR + eight[order + depth]
    return region, offset, rank != oldest, digest.view(np.int64)


def place(start: F.Column, count: F.Column, version: F.Column) -> F.Column:
    """Text version, start and number of passages in one integer that sorts in this order."""
    return F.shiftleft(version, 43).bitwiseOR(F.shiftleft(start, 8)).bitwiseOR(count)


def repeated_spans(texts: DataFrame, by_id: DataFrame) -> DataFrame:
    """Runs of passages that occur earlier, per text.

    ``texts`` has ``doc_id``, ``version`` (a number below 2 ** 20 that tells apart
    different texts of one id) and ``data``; ``by_id`` is the same, partitioned by
    the first two.  Returns ``doc_id``, ``version`` and
    ``spans``: arrays of ``start`` and ``count``.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, versions, data = frame["doc_id"].to_numpy(), frame["version"].to_numpy(), frame["data"].tolist()
            size = np.cumsum([len(d) for d in data])
            edges = np.append(np.searchsorted(size, np.arange(0, size[-1], BYTES_AT_ONCE)), len(data)) if len(size) else []
            for low, high in zip(edges[:-1], edges[1:]):
                for part in parts(data, low, high):
                    anchor, content, number, start, count = regions([data[i][a:b] for i, a, b in part])
                    which = np.array([i for i, _, _ in part])[number] if len(number) else number
                    start = start + np.array([a for _, a, _ in part])[number] if len(number) else start
                    spot = (versions[which].astype(np.int64) << 43) | (start << 8) | count
                    yield pd.DataFrame({"anchor": anchor, "content": content, "doc_id": ids[which], "place": spot})

    def parts(data: list[bytes], low: int, high: int) -> Iterator[list[tuple[int, int, int]]]:
        """The texts as slices of bounded size; slices of one text overlap, so that no passage is lost."""
        held, size = [], 0
        for i in range(low, high):
            for a in range(0, max(1, len(data[i]) - LENGTH + 1), BYTES_AT_ONCE):
                held.append((i, a, min(len(data[i]), a + BYTES_AT_ONCE + LENGTH - 1)))
                size += held[-1][2] - a
                if size >= BYTES_AT_ONCE:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    every = texts.where("doc_id is not null and length(data) >= 100").mapInPandas(
        cut, "anchor long, content long, doc_id long, place long"
    )
    shared = every.groupBy("anchor").count().where("count > 1").select("anchor")
    found = checkpointed(split_join(every, shared, ["anchor"]))

    spot = F.struct("doc_id", "place")
    first = found.groupBy("anchor", "content").agg(F.min(spot).alias("first"), F.count("*").alias("copies"))
    copies = split_join(found, first.where("copies > 1"), ["anchor", "content"]).where(spot > F.col("first")).select("doc_id", "place")

    lots = max(1, found.count() // REGIONS_IN_LOT)
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    split = F.ceil(F.col("kinds") / (REGIONS_IN_LOT // 4))
    dealt = first.join(kinds, "anchor").select(
        "first.*",
        (split > 1).alias("split"),
        F.pmod(F.xxhash64("anchor", F.pmod("content", split)), F.lit(lots)).alias("lot"),
    )
    version = F.shiftright("place", 43)
    start = F.shiftright("place", 8).bitwiseAND(F.lit((1 << 35) - 1))
    count = F.col("place").bitwiseAND(F.lit(255))
    wanted = dealt.groupBy("doc_id", version.cast("int").alias("version")).agg(
        F.collect_list(F.struct("place", "split", "lot", start.cast("int").alias("start"), count.cast("int").alias("count"))).alias("wanted")
    )
    piece = lambda w: F.struct(w["place"].alias("place"), w["split"].alias("split"), w["lot"].alias("lot"), F.substring("data", w["start"] + 1, w["count"] + LENGTH - 1).alias("data"))
    lines = by_id.join(wanted, ["doc_id", "version"]).select("doc_id", F.explode(F.transform("wanted", piece)).alias("w")).select("doc_id", "w.*")

    def compare(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["doc_id", "place"], ignore_index=True)
        region, offset, later, digest = repeats(lot["data"].tolist(), np.arange(len(lot)))
        order = np.lexsort((offset, region, ~later))
        region, offset, later, digest = region[order], offset[order], later[order], digest[order]
        begins = ~later | (np.diff(region, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1)
        count = np.diff(np.append(np.flatnonzero(begins), len(later)))
        region, offset, later, digest = region[begins], offset[begins], later[begins], digest[begins]
        keep = later | lot["split"].to_numpy()[region]
        spots = (lot["place"].to_numpy()[region] & ~np.int64(255)) + (offset << 8) + count
        found = {"doc_id": lot["doc_id"].to_numpy()[region], "place": spots, "later": later, "digest": digest}
        return pd.DataFrame(found)[keep]

    compared = lines.groupBy("lot").applyInPandas(compare, "doc_id long, place long, later boolean, digest long")
    compared = checkpointed(compared)
    apart = compared.where("not later")  # the oldest of each lot, for anchors that are spread over several lots
    oldest = apart.groupBy("digest").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1")
    across = apart.join(oldest, "digest").where(spot > F.col("first")).select("doc_id", "place")
    return (
        copies.union(compared.where("later").select("doc_id", "place"))
        .union(across)
        .groupBy("doc_id", version.cast("int").alias("version"))
        .agg(F.collect_list(F.struct(start.cast("int").alias("start"), count.cast("int").alias("count"))).alias("spans"))
    )


def covered(spans: list | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes that lie in any passage of the spans."""
    runs: list[tuple[int, int]] = []
    for start, count in sorted((s["start"], s["count"]) for s in (spans if spans is not None else ())):
        end = start + count + LENGTH - 1
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """What remains of each text without the passages of 100 bytes that start earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start.
    Returns ``doc_id``, ``text_version``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the remaining bytes) and, if asked for, ``text``: what remains,
    without characters of which only a part does.  Null texts count as empty.
    Equal rows are one document; different texts of one id are ordered by a hash.
    Rows without an id are returned whole and repeat nothing.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    texts = in_small_batches(docs).select(
        "doc_id", F.pmod(F.xxhash64("text"), F.lit(1 << 20)).cast("int").alias("version"), data.alias("data")
    )
    by_id = texts.repartition("doc_id", "version")

    @pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(data, spans):
            runs = covered(found)
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    # Otherwise a filter on the result would run the function a second time, in Python processes of its own.
    cut = cut.asNondeterministic()
    joined = by_id.join(repeated_spans(texts, by_id), ["doc_id", "version"], "left")
    joined = joined.select("doc_id", F.col("version").alias("text_version"), cut("data", "spans").alias("r"))
    result = joined.select("doc_id", "text_version", "r.*")
    return result if with_text else result.drop("text")


def repeated_bytes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much of it occurs earlier and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeats(docs).drop("text_version")
