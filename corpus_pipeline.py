"""From raw documents to packed training sequences.

``STAGES`` names the stages in order.  Each takes the session, the documents that
the stage before kept, and the folder of the other tables; ``run`` applies all of
them to the ``documents`` table, with every intermediate result written to the
cluster's shared folder and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.llm.common import saved, table
from voxsky.llm.decontaminate import find_passages
from voxsky.llm.line_dedup import drop_repeated_chunks
from voxsky.llm.near_dedup import near_duplicates
from voxsky.llm.packing import pack_documents
from voxsky.llm.quality import score_quality
from voxsky.llm.queries import ranks_file


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    return _without(docs, score_quality(docs, docs, table(spark, sf_dir, "labels")).filter("score < 0.3"))


def unique_chunks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated runs of lines out of texts, and drop documents that consist of them alone."""
    cleaned = drop_repeated_chunks(docs).filter("size(removed) = 0 or btrim(text, ' \\n\\r\\t') != ''")
    if "n_chars" in docs.columns:
        changed = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return _without(docs, find_passages(docs, table(spark, sf_dir, "benchmark")).filter("size(spans) > 0"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, ranks_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("line dedup", unique_chunks),
    ("near dedup", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the pieces in their sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
