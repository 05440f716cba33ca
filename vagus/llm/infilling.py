"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix between units (words or single other
characters), and the middle moves to the end, behind the two parts around it.
A regular expression counts the units.  A second one, written for each text, takes
exactly as many units into its groups as the parts have, and its one match turns
the text into the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
COUNTED_TOGETHER = 64
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20


def unit_count(text: Column) -> Column:
    """The number of units in a text.

    Counts them by the dozen and then the rest, as a counted match is held in
    memory, and single units take many times the memory of their text.
    """
    together = f"{UNIT}{{{COUNTED_TOGETHER}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{together})*+", "")
    return F.regexp_count(text, F.lit(rf"\G{together}")).cast("long") * COUNTED_TOGETHER + F.regexp_count(rest, F.lit(UNIT))


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 for each id, always the same; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def parts(output: str, form: str) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix, read from an output that is not plain."""
    between = F.split(F.col(output), "<[PSM]>", -1)
    psm = F.col(form) == "psm"
    return F.when(psm, between[1]).otherwise(between[2]), between[3], F.when(psm, between[2]).otherwise(between[1])


def restored(output: str, form: str) -> Column:
    """The original text, from the columns that hold an output and its form."""
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(*parts(output, form)))


def with_middle_last(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` with each text rearranged for infilling.

    Returns the id, ``n`` (units), ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars``.  ``form`` is ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle),
    ``spm`` (``<S>``suffix``<P>``prefix``<M>``middle) or ``plain``: the text as it is,
    for one in ten texts, empty texts and those that hold a marker already.  Plain
    texts have no parts, so their lengths are null.  Cuts and form follow from the
    id and ``seed`` alone, so repeated rows give equal results.  A null text
    counts as empty.  Other columns are left out.
    """
    first, second, third, fourth = draws(id_col, seed)
    text = F.col("_text")
    plain = (text == "") | text.contains("<P>") | text.contains("<S>") | text.contains("<M>") | (third % 100 >= PLAIN_FROM)
    counted = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        id_col, "_text", unit_count(text).alias("n")
    )
    one, other = first % (F.col("n") + 1), second % (F.col("n") + 1)
    planned = counted.select(
        id_col,
        "_text",
        "n",
        F.when(plain, "plain").when(fourth % 100 < SUFFIX_FIRST_BELOW, "spm").otherwise("psm").alias("form"),
        F.least(one, other).alias("_start"),
        F.abs(one - other).alias("_length"),
    )
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)", "_start", "_length")
    arranged = F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2")
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, arranged))
    prefix, middle, _ = parts("output", "form")
    cut = F.col("form") != "plain"
    return planned.select(id_col, "n", "form", output.alias("output")).withColumns(
        {"prefix_chars": F.when(cut, F.length(prefix)).cast("long"), "middle_chars": F.when(cut, F.length(middle)).cast("long")}
    )


def infilling_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged for infilling, with digests of the outputs and of the texts read back from them."""
    done = with_middle_last(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
