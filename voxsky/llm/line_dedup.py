"""Removing runs of lines that many documents repeat.

A run of lines is repeated where each line and the one after it stand together
elsewhere too.  So documents are compared by pairs of neighbouring lines, and the
pairs found earlier in the corpus add up to whole repeated passages, wherever
these begin and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import saved

RANGES = "array<struct<first:int,lines:int>>"


def _blank(text: Column) -> Column:
    return F.btrim(text, F.lit(" \n\r\t")) == ""


def _line_pairs(docs: DataFrame) -> DataFrame:
    """A row per two neighbouring lines that are not both blank: ``doc_id``, ``first`` and ``pair``, their SHA-256."""
    lined = docs.select("doc_id", F.split(F.col("text").cast("string"), "\n").alias("lines"))
    lined = lined.filter("doc_id is not null and size(lines) > 1")
    both = F.zip_with(F.slice("lines", F.lit(1), F.size("lines") - 1), F.slice("lines", F.lit(2), F.size("lines") - 1), lambda a, b: F.concat(a, F.lit("\n"), b))
    pairs = lined.select("doc_id", F.posexplode(both).alias("first", "body")).filter(~_blank(F.col("body")))
    return pairs.select("doc_id", "first", F.unhex(F.sha2("body", 256)).alias("pair"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove every run of two or more lines that the corpus has earlier.

    Returns the columns of ``docs`` with ``text`` cleaned, and ``removed``: the
    line ranges taken out (``first``, from 0, and ``lines``), replacing any
    column of that name.  Ranges that touch, or have only blank lines between
    them, are one.  Earlier means a smaller ``doc_id``, or the same one and
    further up in the text without overlap.  The first occurrence of every line
    stays.  Lines are equal if their bytes are, which SHA-256 tells.

    A null text stays null.  Blank runs, single lines, and documents without an
    id are left alone.  Rows that repeat an id are one document and are cleaned
    alike.  All work is done by Spark's own functions.
    """
    pairs = saved(_line_pairs(docs), "line-pairs")
    place = F.struct("doc_id", "first")
    repeated = pairs.groupBy("pair").agg(F.count("*").alias("n"), F.min(place).alias("kept")).filter("n > 1").select("pair", "kept")
    # In three equal lines the second pair overlaps the first and repeats nothing.
    later = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") > F.col("kept.first") + 1)
    extra = pairs.join(repeated, "pair").filter(later)
    extra = extra.groupBy("doc_id").agg(F.array_sort(F.collect_set("first")).alias("removed"))

    out = docs.drop("removed").join(extra, "doc_id", "left")
    cleaned = _without(F.col("text").cast("string"), F.col("removed"))
    out = out.withColumn("removed", F.when(F.col("removed").isNotNull(), cleaned))
    return out.withColumn("text", F.coalesce("removed.text", F.col("text").cast("string"))).withColumn(
        "removed", F.coalesce("removed.ranges", F.array().cast(RANGES))
    )


def _without(text: Column, firsts: Column) -> Column:
    """``text`` without the line pairs that begin at ``firsts``, sorted, and the ``ranges`` that these make up."""

    def gaps(d: Column) -> Column:
        end = F.concat(F.array(F.lit(0)), F.transform(d["firsts"], lambda f: f + 2))
        begin = F.concat(d["firsts"], F.array(F.size(d["lines"])))
        between = F.zip_with(end, begin, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

        def stays(g: Column) -> Column:
            outer = (g["a"] == 0) | (g["b"] == F.size(d["lines"]))
            return (g["b"] > g["a"]) & (outer | ~_blank(F.array_join(F.slice(d["lines"], g["a"] + 1, g["b"] - g["a"]), "")))

        return F.struct(d["lines"].alias("lines"), F.filter(between, stays).alias("gaps"))

    def result(d: Column) -> Column:
        kept = F.flatten(F.transform(d["gaps"], lambda g: F.slice(d["lines"], g["a"] + 1, g["b"] - g["a"])))
        first = F.concat(F.array(F.lit(0)), F.transform(d["gaps"], lambda g: g["b"]))
        end = F.concat(F.transform(d["gaps"], lambda g: g["a"]), F.array(F.size(d["lines"])))
        ranges = F.zip_with(first, end, lambda a, b: F.struct(a.alias("first"), (b - a).alias("lines")))
        return F.struct(F.array_join(kept, "\n").alias("text"), F.filter(ranges, lambda r: r["lines"] > 0).alias("ranges"))

    # The arrays travel in one struct, so the text is split once a row.
    rows = F.array(F.struct(F.split(text, "\n").alias("lines"), firsts.alias("firsts")))
    return F.transform(F.transform(rows, gaps), result)[0]
