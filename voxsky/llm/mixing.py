"""Mixing sources of text to target weights.

Each source gets a budget of words.  Budgets above a source's size take whole
passes over it first; what is left is drawn without replacement, better documents
with better chances (Efraimidis and Spirakis): each document gets an exponential
key divided by its quality, and those with the smallest keys fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import running_totals, saved

WORD = r"[^\x20\x09-\x0D]+"


def letter_share(text: Column) -> Column:
    """Share of letters and white space in a text, 0.05 at least: low for tables, codes and debris."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def source_targets(sizes: DataFrame, percent: int, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in the order of their names, null last, take the ``weights`` in turn.
    They share ``percent`` of all sizes by weight, but none gets more than ``most``
    times its size; what that leaves over goes to the others, again by weight.
    """
    turn = F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int")
    ordered = running_totals(sizes, F.lit(1), [F.asc_nulls_last("source")], name="turn")
    ordered = saved(
        ordered.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"), (most * F.col("source_size")).alias("cap")),
        "sources",
    )
    budget = (ordered.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    # Words for each unit of weight.  It only rises, since every source that meets its cap leaves more to the rest.
    level = 0.0
    while True:
        below = F.col("cap") > F.lit(level) * F.col("weight")
        full, open_weight = ordered.agg(F.sum(F.when(~below, F.col("cap"))), F.sum(F.when(below, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (budget - (full or 0)) / open_weight
        if raised <= level:
            break
        level = raised
    return ordered.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), F.col("cap").cast("double")).alias("target"))


def mix_sources(
    docs: DataFrame, percent: int = 150, weights: tuple[int, ...] = (3, 1, 2), most: int = 2, quality: Column | None = None, seed: int = 13
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``,
    ``target`` (the budget of the source, see ``source_targets``) and ``taken``: the
    words that the mix takes, repeats counted.  A source gives its budget to the
    word: the last document drawn is cut where the budget ends.  ``quality`` is an
    expression above 0 on the columns of ``docs``, by default the share of letters.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Null and empty texts have
    size 0 and give nothing.  Null sources are one source, and so are empty ones.
    Rows that repeat an id are documents of their own with the same random number.
    Draws depend on ``seed`` and ids alone, so runs agree.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    weight = F.greatest(F.coalesce((letter_share(text) if quality is None else quality).cast("double"), F.lit(0.0)), F.lit(1e-6))
    # Documents without an id draw by their text.
    number = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), text))
    chance = (F.pmod(number, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = saved(
        docs.select(
            "doc_id", F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"), (-F.log(chance) / weight).alias("key")
        ),
        "sized",
    )
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), percent, weights, most), "targets")
    targets = targets.withColumnRenamed("source", "of")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    joined = joined.withColumn("whole", passes * F.col("size"))
    joined = joined.withColumn("budget", F.round(F.col("target") - passes * F.col("source_size")).cast("bigint"))

    drawn = running_totals(joined.filter("budget > 0"), F.col("size"), [F.asc("key"), F.asc("doc_id"), F.asc("size")], ["source"], "filled")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - F.col("filled") + F.col("size")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    drawn = drawn.select(*columns, (F.col("whole") + part).alias("taken"))
    return drawn.unionByName(joined.filter("budget <= 0").select(*columns, F.col("whole").alias("taken")))
