"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxsky.session import bound_batches, scratch_path

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters: scripts that put no spaces between words.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return bound_batches(spark).read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later stages, and tasks that are run again after an
    executor is lost, read the files instead of computing ``df`` anew.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, value: Column, order: Sequence[Column], group: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row and all before it, in ``order`` within its ``group``.

    Rows are sorted over all partitions, and each partition then starts from the
    sums of those before it, so a group of any size is spread over many tasks.
    With a value of 1 this numbers the rows.  Rows that ``order`` doesn't tell
    apart follow each other in any order.
    """
    ordered = df.withColumn(name, value.cast("bigint")).orderBy(*(F.asc_nulls_last(g) for g in group), *order)
    placed = saved(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    # The id's upper bits are the number of the partition.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sums = placed.groupBy(*group, "_part").agg(F.sum(name).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        F.col("_part").alias("_of"), *(F.col(g).alias(f"_{g}") for g in group), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    same = F.col("_part") == F.col("_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    here = Window.partitionBy(*group, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn(name, F.sum(name).over(here)).join(before, same, "left")
    return placed.withColumn(name, F.col(name) + F.col("_before")).select(*df.columns, name)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled ids per label value, chosen by a hash of the id, ready to broadcast.

    ``labels`` has ``doc_id`` and the label column.  The chosen ids pass
    through the driver, so the result's size is bounded by ``rows`` times the
    number of label values, whatever the size of the table.  Rows of the
    held-out fifth and rows without a label are left out; of repeated ids one
    label is used.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out()
    )
    shares = {r["label"]: min(1.0, rows / r["count"]) for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    chosen = F.lit(False)
    for value, share in sorted(shares.items(), key=str):
        chosen = chosen | ((F.col("label") == F.lit(value)) & (place < F.lit(share)))
    picked = {r["doc_id"]: r["label"] for r in known.filter(chosen).collect()}
    schema = known.select("doc_id", "label").schema
    return labels.sparkSession.createDataFrame(sorted(picked.items()), schema)


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, empty where null."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes, or one row."""
    for batch in batches:
        if batch.nbytes <= limit or batch.num_rows <= 1:
            yield batch
            continue
        rows = max(1, batch.num_rows * limit // batch.nbytes)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut between two tables.

    A table holds what a few batches held and one group at most beyond that;
    callers bound the size of a group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        last = keys[batch.num_rows - 1]
        cut = batch.num_rows
        while cut and keys[cut - 1] == last:
            cut -= 1
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(held[-1].schema.get_field_index(key))[-1] != last:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
