"""Append-only state of incremental (micro-batch) jobs.

A micro-batch only adds its own facts to a table; nothing written earlier is
read, changed or removed.  A batch that is cut short and replayed leaves some
facts twice, so readers merge them with an idempotent rule (distinct rows, the
newest, the smallest).  Together with the stream's checkpoint, a restart then
neither loses nor double-counts, and a batch costs the same however long the
history of its keys is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_facts(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_facts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All facts so far, possibly repeated; empty before the first batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
