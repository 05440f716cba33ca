"""Filtering web pages by rules on their address and by the reputation of their host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vagus.llm.blocks import checkpointed

# Rules of the crawl: host and start of the path.
CRAWL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
# Suffixes of two labels under which anyone can register a name.
SHARED_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "com.br", "co.in", "com.cn", "co.kr", "co.za", "com.mx", "com.tr"]
LEVELS = ["everything", "suffix", "domain", "host"]
# Correlations between the pages of a group that are tried, from 0.001 to 0.9.
ALIKE = [0.001 * 900 ** (k / 40) for k in range(41)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host behind the first ``://`` (A-Z in lower case) and the path; both empty if there is none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits: a struct of ``verdict`` and ``rule``, or null.

    A rule fits its host and every subdomain, if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """How likely a page of each host is good, from pages with a known outcome.

    ``outcomes`` has one row per page: ``host`` and ``good`` (1, 0, or null if
    unknown).  Each level, from all pages over suffix and registered domain down to
    the host, has a beta prior around the estimate of the level above.  The
    strength of a level's prior comes from how much its groups differ beyond
    chance: it is the likeliest one if counts are about normal with the variance of
    a beta-binomial, in which a large group weighs little more than a middling one.
    Returns ``host``, ``reputation`` (posterior mean) and ``at_best``,
    which is ``deviations`` posterior standard deviations higher.
    """
    labels = F.split("host", r"\.")
    shared = F.array_join(F.slice(labels, -2, 2), ".").isin(SHARED_SUFFIXES)
    taken = F.when(F.size(labels) < 2, 1).when(shared & (F.size(labels) > 2), 3).otherwise(2)
    domain = F.array_join(F.slice(labels, -taken, taken), ".")
    table = checkpointed(
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", domain)
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", ""))
        .withColumn("everything", F.lit(0))
    )
    above = table.groupBy("everything").agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean"))
    for higher, level in zip(LEVELS, LEVELS[1:]):
        groups = table.groupBy(*dict.fromkeys([level, higher])).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(above, higher)
        spread = F.col("mean") * (1 - F.col("mean"))
        off = (F.col("good") - F.col("n") * F.col("mean")) ** 2 / (F.col("n") * spread)
        wider = [1 + (F.col("n") - 1) * alike for alike in ALIKE]
        misfits = groups.where("n > 1").agg(*[F.sum(F.log(w) + off / w) for w in wider]).first()
        alike = 0.1 if misfits[0] is None else min(zip(misfits, ALIKE))[1]
        strength = 1 / alike - 1
        size = F.col("n") + strength
        mean = (F.col("good") + strength * F.col("mean")) / size
        above = groups.select(level, mean.alias("mean"), size.alias("size"))
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("size") + 1))
    return above.select("host", F.col("mean").alias("reputation"), (F.col("mean") + deviations * error).alias("at_best"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], worst: float = 0.5, id_col: str = "page_id"
) -> DataFrame:
    """Allow or block every page.

    ``outcomes`` maps page ids to ``good`` (1 or 0).  A rule that fits decides;
    otherwise a page is blocked if its host, even at best, has less than a share
    of ``worst`` good pages.  Null and malformed addresses have an empty host,
    which is judged like any other.  Returns the id, ``host``, ``path``, ``rule``,
    ``verdict`` and the host's ``reputation``.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    known = outcomes.groupBy(id_col).agg(F.max("good").alias("good"))
    reputation = host_reputation(found.select(id_col, "host").join(known, id_col, "left").select("host", "good"))
    method = F.when(F.col("at_best") < worst, "block").otherwise("allow")
    return found.join(reputation, "host", "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", method).alias("verdict"), "reputation"
    )


def judge_pages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page by the crawl's rules, the rest by the quality of the documents taken from the same host.

    A page's address ends in the number of the document taken from it.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    document = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.select("page_id", F.nullif(document, F.lit("")).cast("long").alias("doc_id"))
    return judge_pages(pages, outcomes.join(labels, "doc_id").select("page_id", "good"), CRAWL_RULES)
