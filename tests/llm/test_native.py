"""Page rules, sharding and decontamination against plain versions."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter


from vagus.llm import sharding
from vagus.llm.decontamination import find_items, without_items
from vagus.llm.sharding import cut_points, shard_documents
from vagus.llm.urls import CRAWL_RULES, host_reputation, judge_pages


def test_page_rules(spark):
    """Made-up addresses; each with the rule that has to win."""
    cases = {
        "http://A.Example.com/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.www.example.com/en/#top": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "ftp://x.net/es/2": ("x.net", "/es/2", "net/es/", "block"),
        "http://x.net/ES/2": ("x.net", "/ES/2", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] + [(None, None, "x")], "page_id long, url string, host string")
    got = judge_pages(pages, spark.createDataFrame([], "page_id long, good int"), CRAWL_RULES).collect()
    assert len(got) == len(cases) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got if r.page_id is not None} == dict(enumerate(cases.values()))
    assert judge_pages(pages.limit(0), spark.createDataFrame([], "page_id long, good int"), CRAWL_RULES).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    """Two registered domains, one bad and one good, and a host of each that has a single page."""
    rows = [(f"h{i}.bad.org", int(j == 0)) for i in range(8) for j in range(12)]
    rows += [(f"h{i}.good.org", int(j > 0)) for i in range(8) for j in range(12)]
    rows += [("new.bad.org", None), ("new.good.org", None), ("one.good.org", 0)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["h1.bad.org"].at_best < 0.5 and got["new.bad.org"].reputation < 0.3
    assert got["new.good.org"].reputation > 0.7 and got["one.good.org"].reputation > 0.5


def test_a_hot_host_does_not_hide_bad_ones(spark):
    """Made-up hosts of one domain: many good ones, ten bad ones, and one with most of all pages."""
    hosts = [(f"good{i}.site.org", 85, 15) for i in range(200)] + [(f"bad{i}.site.org", 0, 100) for i in range(10)]
    for more in ([], [("hot.site.org", 85_000, 15_000)]):
        counts = spark.createDataFrame(hosts + more, "host string, good int, bad int")
        pages = counts.selectExpr("host", "explode(concat(array_repeat(1, good), array_repeat(0, bad))) as good")
        blocked = {r.host for r in host_reputation(pages).collect() if r.at_best < 0.5}
        assert blocked == {f"bad{i}.site.org" for i in range(10)}


def plain_minimax(sizes, shards):
    """The smallest possible largest sum over all ways to cut the list."""
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])))
    return best


def test_cuts_are_optimal(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_DIGITS", 1)
    monkeypatch.setattr(sharding, "MORE_DIGITS", 1)
    rng = random.Random(8)
    for case in range(4):
        keys = sorted({f"{rng.getrandbits(16 if case else 3):08x}"[::-1] for _ in range(14)})
        rows = [(k, rng.randint(1, 50)) for k in keys for _ in range(rng.randint(1, 3))]
        sizes = Counter()
        for k, s in rows:
            sizes[k] += s
        cuts = cut_points(spark.createDataFrame(rows, "key string, size long"), 4)
        shards = Counter()
        for k, s in sizes.items():
            shards[sum(k >= c for c in cuts)] += s
        assert max(shards.values()) == plain_minimax([sizes[k] for k in keys], 4)


def test_shards(spark):
    """Copies, nulls, empty and long texts; equal texts share a shard and slots have no gaps."""
    texts = [f"text {i} " * (i % 7 + 1) for i in range(400)] + ["copy"] * 60 + [None, None, "", "é" * 900]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "x", 1)], "doc_id long, text string, shard int")
    got = shard_documents(docs).collect()
    assert len(got) == len(texts) + 2
    by_text, sizes, slots = {}, Counter(), {}
    for r in got:
        text = "x" if r.doc_id is None else texts[r.doc_id]
        assert r["size"] == len((text or "").encode()) + 1
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        assert by_text.setdefault(text, r.shard) == r.shard
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.6 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).count() == 0


def plain_leaks(docs, items):
    cut = lambda t: [tuple(w[i : i + 5]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for i in range(len(w) - 4)]
    out = set()
    for d, text in docs:
        all_ = cut(text)
        for i, item in items:
            target = Counter(cut(item))
            n = target.total()
            for s in range(len(all_)) if n else ():
                window = Counter(all_[s : s + n])
                if (window & target).total() / (window | target).total() >= 0.8:
                    out.add((d, i))
    return out


def test_leaks_equal_all_windows(spark):
    """Invented word salad with items hidden whole, edited, cut short and torn apart."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    salad = lambda n: rng.choices(words, k=n)
    items = [(i, " ".join(salad(rng.randint(5, 50)))) for i in range(12)] + [(20, "too short"), (21, None), (22, "a b " * 10)]
    docs = [(0, None), (1, ""), (2, "a b " * 300), (3, "A, b! " * 4)]
    for d in range(4, 90):
        item = rng.choice(items[:12])[1].split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(item))
            item[at : at + 1] = rng.choice([[], ["new"], [item[at], "new"]]) if len(item) > 5 else [item[at]]
        docs.append((d, " ".join([*salad(rng.randint(0, 60)), *item, *salad(rng.randint(0, 60))]).title()))
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs] + [docs[5] + (1,), (None, items[0][1], 1)], "doc_id long, text string, item_id int")
    targets = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_leaks(docs, items)
    assert len(expected) > 20
    got = find_items(frame, targets)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert {r.doc_id for r in without_items(frame, targets).collect()} == {None, *dict(docs)} - {d for d, _ in expected}
    assert find_items(frame.limit(0), targets).count() == 0 == find_items(frame, targets.limit(0)).count()


def test_reordered_and_cut_leaks(spark):
    """An invented item with its halves swapped, and one in which the document ends."""
    item = [f"w{i}" for i in range(50)]
    other = [f"x{i}" for i in range(40)]
    docs = [(1, " ".join([*other, *item[25:], *item[:25], *other])), (2, " ".join([*other, *item[:42]])), (3, " ".join([*other, *item[:38]]))]
    items = [(7, " ".join(item))]
    assert plain_leaks(docs, items) == {(1, 7), (2, 7)}
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in got.collect()} == {(1, 7, 40), (2, 7, 40)}
