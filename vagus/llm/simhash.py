"""Near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints that differ in few bits are found with a hierarchical index: the
fingerprints are sorted by their rank in the reflected Gray code, which puts
similar ones side by side, and runs of them hang below nodes that hold the bits
all of them share.  A search adds up differing bits from the top and leaves a
node with everything below it as soon as the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import block_starts, checkpointed, components, in_blocks, in_small_batches, spanning_links, whole_blocks

FANOUT = 8
BLOCK_ROWS = 4096
PAIRS_AT_ONCE = 1 << 20


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [words]
    if len(words) > shingle_words:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, starts: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``codes`` within one block whose codes differ in at most ``most`` bits.

    ``starts`` says where blocks begin; each block is in Gray order.  Node n of a
    level covers positions first[n] .. first[n + 1] - 1.
    """
    size = len(codes)
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, size)))
    within = np.arange(size) - starts[block]
    levels = [(np.arange(size + 1), np.full(size, ~np.uint64(0)), codes)]
    width = 1
    while len(levels[-1][0]) - 1 > len(starts):
        width *= FANOUT
        first = np.flatnonzero(within % width == 0)
        shared = ~(np.bitwise_and.reduceat(codes, first) ^ np.bitwise_or.reduceat(codes, first))
        levels.append((np.append(first, size), shared, codes[first] & shared))
    tops = levels[-1][0]
    work = np.cumsum(np.diff(np.append(starts, size))[block])
    slices = np.searchsorted(work, np.arange(0, work[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    for begin, end in zip(slices[:-1], slices[1:]):
        query = np.arange(begin, end)
        node = np.searchsorted(tops, query, "right") - 1
        seen = np.zeros(len(query), np.uint64)
        differing = np.zeros(len(query), np.uint8)
        for level in range(len(levels) - 1, -1, -1):
            first, shared, value = levels[level]
            differing = differing + np.bitwise_count((codes[query] ^ value[node]) & shared[node] & ~seen)
            keep = (differing <= most) & (first[node + 1] > query + 1)
            query, node, differing = query[keep], node[keep], differing[keep]
            seen = shared[node]
            if level:
                below = levels[level - 1][0]
                child, last = np.searchsorted(below, first[node]), np.searchsorted(below, first[node + 1])
                count = last - child
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, differing, seen = (np.repeat(x, count) for x in (query, differing, seen))
                node = np.repeat(child, count) + step
        yield query, node


def fingerprint_links(codes: DataFrame, most: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``code``) differing in at most ``most`` <= 3 bits.

    Two such fingerprints agree in one of four 16-bit blocks, and in one of four
    quarters of what remains; each of these 16 choices is a key under which they
    meet.  Of each block of fingerprints only a spanning forest is returned.
    """
    if not 0 <= most <= 3:
        raise ValueError("most must lie between 0 and 3")

    def key(table: int) -> F.Column:
        """Sixteen bits at one place, and twelve of the 48 behind them, the code taken as a ring."""
        at, quarter = divmod(table, 4)
        ring = F.shiftrightunsigned("code", 16 * at)
        if at:
            ring = ring.bitwiseOR(F.shiftleft("code", 64 - 16 * at))
        rest = F.shiftrightunsigned(ring, 16 + 12 * quarter).bitwiseAND(F.lit(0xFFF))
        return F.shiftleft(ring.bitwiseAND(F.lit(0xFFFF)), 12).bitwiseOR(rest).bitwiseOR(F.lit(table << 28))

    keyed = codes.select("code", F.explode(F.array(*map(key, range(16)))).alias("key"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_blocks(frames, ["key"]):
            starts = block_starts(frame, ["key"])
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(frame))))
            values = frame["code"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(values), block))
            found = spanning_links(len(frame), close_pairs(values[order], starts, most))
            signed = values[order].view(np.int64)
            yield pd.DataFrame({"a": signed[found[0]], "b": signed[found[1]]})

    return in_blocks(keyed, ["key"], "code", BLOCK_ROWS).mapInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, most: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with their fingerprint and the group of near-duplicates they belong to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that can be reached over fingerprints
    differing in at most ``most`` bits.  Null and empty texts have fingerprint
    zero and are linked like any other.  Equal rows are each returned.  A null
    id counts as larger than any other.
    """

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    prints = checkpointed(
        in_small_batches(docs).select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col).cast("binary")).alias("code"))
    )
    least = prints.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(least.select("code"), most))
    grouped = least.join(roots, least.code == roots.node, "left").select(
        "code", "least", F.coalesce("root", "code").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(smallest, "root").select("code", "component_id")
    return prints.join(groups, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Equal ids are one document.  Rows without an id stay.
    """
    groups = simhash_groups(docs, shingle_words, most).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")


def document_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to three differing bits."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
