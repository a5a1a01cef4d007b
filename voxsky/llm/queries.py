"""The corpus operators with production settings, each over its whole table.

Every function takes the session and the folder of the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.llm.common import held_out, saved, table
from voxsky.llm.decontaminate import find_passages
from voxsky.llm.language_id import identify_language
from voxsky.llm.line_dedup import drop_repeated_chunks
from voxsky.llm.mixing import mix_sources
from voxsky.llm.near_dedup import near_duplicates
from voxsky.llm.nearest import nearest
from voxsky.llm.packing import pack, token_pieces
from voxsky.llm.private_data import KINDS, find_private_data, spans_text
from voxsky.llm.quality import score_quality
from voxsky.llm.resampling import resample_to_target
from voxsky.llm.substring_dedup import drop_repeated_passages
from voxsky.llm.toxicity import score_toxicity


def ranks_file() -> str:
    """Byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def chunk_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of lines that the corpus has earlier."""
    docs = drop_repeated_chunks(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", F.size("removed").cast("bigint").alias("n_chunks_removed"), "removed")


def passage_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of sentences that the corpus has earlier."""
    return drop_repeated_passages(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=2)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = token_pieces(table(spark, root, "documents"), ranks_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    placed = pack(saved(pieces, "pieces"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(table(spark, root, "documents"))
    kinds = F.transform("checked", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(n))).cast("bigint").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    every = F.array_sort(F.concat("checked", "added"))
    digest = F.sha2(spans_text(F.col("checked")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans_text(every).alias("spans"), F.size("added").alias("n_added"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, root, "documents")
    return identify_language(docs, docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten words in a row of a benchmark item."""
    found = find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "near",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, root, "documents")
    scored = score_quality(docs, docs, table(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, root, "documents")
    scored = score_toxicity(docs, docs, table(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "patterns")


def target_resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to read like the benchmark items."""
    drawn = resample_to_target(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mix_sources(table(spark, root, "documents"))
