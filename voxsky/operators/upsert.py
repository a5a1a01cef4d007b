"""Keyed upserts of delivery tables: the newest version of each key wins.

The merge is an aggregate (``max`` of a struct led by the version columns),
so it is associative, commutative and idempotent: merging the same
deliveries again, in any order or in several batches, gives the same table.
Snapshots are written as numbered versions under one table folder; readers
take the newest committed version.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], version: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` tuple.

    Remaining columns break ties deterministically, so exact repeats count
    once and the choice never depends on arrival order.
    """
    others = [c for c in df.columns if c not in keys]
    ver = [F.col(v) if isinstance(v, str) else v for v in version]
    packed = F.struct(*[v.alias(f"_v{i}") for i, v in enumerate(ver)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    out = best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
    return out.select(*df.columns)


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], version: Sequence[Column | str]) -> DataFrame:
    """Upsert ``incoming`` into ``current`` keeping the newest row per key."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_by(both, keys, version)


_VERSION = re.compile(r"^v(\d{8})$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers under ``table`` whose write finished (``_SUCCESS`` present)."""
    fs, root = _hadoop_fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_snapshot(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot of a versioned table, or None."""
    vs = committed_versions(spark, table)
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table}/v{vs[-1]:08d}")


def write_snapshot(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of ``table``; returns its path.

    A crash mid-write leaves a version without ``_SUCCESS`` that readers
    ignore; the next write picks a fresh number.
    """
    spark = df.sparkSession
    fs, root = _hadoop_fs(spark, table)
    nums = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            m = _VERSION.match(st.getPath().getName())
            if m:
                nums.append(int(m.group(1)))
    path = f"{table}/v{(max(nums) + 1 if nums else 1):08d}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def upsert_snapshot(incoming: DataFrame, table: str, keys: Sequence[str], version: Sequence[Column | str]) -> DataFrame:
    """Merge a delivery batch into a versioned keyed table and return the new state."""
    spark = incoming.sparkSession
    current = read_snapshot(spark, table, incoming.schema)
    merged = merge_latest(current, incoming, keys, version)
    path = write_snapshot(merged, table)
    return spark.read.schema(incoming.schema).parquet(path)
