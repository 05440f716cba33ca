"""Infilling against cutting lists of units in plain Python."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from vagus.llm.infilling import restored, with_middle_last


def plain_infilling(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    start, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:start], units[start:end], units[end:]))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return doc_id, len(units), "plain", text, None, None
    if fourth % 100 < 20:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_parts_equal_plain_ones(spark):
    """Made-up texts with line breaks, dollar signs, broken markers, characters beyond 16 bits, and a very long one."""
    texts = [
        None, "", "a", "\n", "one two  three\r\n4.5 $1 \\2 {3}+", "<P", "<", "S> <M <S<P", "has <M> inside", "héé 𝒳𝒴 🎉🎉 ok", "a" * 500,
        "word, " * 64, "word " * 32, "x1" * 33, "very long 🎉 " * 60_000, " \x85\x00",
    ]
    rows = [(i * 100 + k, t) for i, t in enumerate(texts) for k in range(12 if len(t or "") < 10_000 else 2)] + [(None, "no id"), (7, "same"), (7, "same")]
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    done = with_middle_last(docs).withColumn("back", restored("output", "form")).collect()
    got = sorted([(r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in done], key=str)
    assert got == sorted((plain_infilling(*row) for row in rows), key=str)
    assert {r.form for r in done} == {"plain", "psm", "spm"}
    assert sorted((str(r.doc_id), r.back) for r in done) == sorted((str(i), t or "") for i, t in rows)
    assert with_middle_last(docs.limit(0)).count() == 0


def test_units_are_counted_once(spark, data_root):
    """The plan must not repeat the count for each column that needs it, and stays out of Python."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    done = with_middle_last(docs).select("n", F.sha2("output", 256), "middle_chars")
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 2 and "Python" not in plan
