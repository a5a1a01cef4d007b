"""Stored results: intermediate tables, and stages that a rerun goes on from.

Every stage writes its results by subject into a new folder below the output
folder, and then a record of the subjects that are complete and of that folder.
Readers follow the records only, so what a broken run has left is never mistaken for
a result, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxsky.session import output_root

RECORD = "subject string, folder string"


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class SubjectStages:
    """Stages below the folder ``out``; ``schemas`` has the columns of each beside ``subject``."""

    spark: SparkSession
    out: str
    schemas: dict[str, str]
    failed: dict[str, str] = field(default_factory=dict)

    def records(self, stage: str) -> DataFrame:
        """Complete subjects of a stage and the folder of each."""
        path = f"{self.out}/complete/{stage}"
        return self.spark.read.schema(RECORD).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], RECORD)

    def read(self, stage: str, subjects: DataFrame | None = None) -> DataFrame:
        """Results of the complete subjects of a stage."""
        # A subject counts once, though two runs at a time may both have written it.
        records = self.records(stage).groupBy("subject").agg(F.min("folder").alias("folder"))
        schema = f"subject string, {self.schemas[stage]}"
        parts = None
        for (folder,) in records.select("folder").distinct().collect():
            rows = self.spark.read.schema(schema).parquet(f"{self.out}/{folder}").withColumn("folder", F.lit(folder))
            parts = rows if parts is None else parts.unionByName(rows)
        if parts is None:
            return self.spark.createDataFrame([], schema)
        found = parts.join(records, ["subject", "folder"], "left_semi").drop("folder")
        return found if subjects is None else found.join(subjects, "subject", "left_semi")

    def run(self, stage: str, subjects: list[str], build: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Bring a stage up to date for ``subjects``; returns those that are complete.

        ``build`` gets a table of the subjects that the stage lacks.  If it fails, they
        are run again in halves until the one that fails stands alone; ``failed`` says
        why, and the others go on.
        """
        done = {r.subject for r in self.records(stage).collect()}
        waiting = [[s for s in subjects if s not in done]]
        while waiting:
            batch = waiting.pop()
            if not batch:
                continue
            names = self.spark.createDataFrame([(s,) for s in batch], "subject string")
            folder = f"{stage}/{uuid.uuid4().hex[:12]}"
            try:
                build(names).write.partitionBy("subject").parquet(f"{self.out}/{folder}")
            except (PySparkException, Py4JJavaError) as e:
                if len(batch) == 1:
                    self.failed[batch[0]] = f"{stage}: {str(e).strip().splitlines()[-1][:200]}"
                else:
                    waiting += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
                continue
            names.withColumn("folder", F.lit(folder)).coalesce(1).write.mode("append").parquet(f"{self.out}/complete/{stage}")
            done.update(batch)
        return [s for s in subjects if s in done]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared one and read back, so that several consumers read files instead of computing it again."""
    path = output_root(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder on a cluster) the rows are checkpointed there, which cuts the
    lineage and survives lost executors.  Without one the rows are persisted
    in memory and on local disk, and lost blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        # Writing a checkpoint recomputes its input unless it is cached, so
        # the rows are computed once, written, and the cache released.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
