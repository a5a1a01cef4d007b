"""Tensor fits of planted tensors, and stages that stop, fail and go on."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from voxsky.plans.stages import SubjectStages

TILE = ", ".join(f"{c} int" for c in ("nx", "ny", "nz", "x0", "y0", "z0", "sx", "sy", "sz"))


def test_failing_subject_leaves_others_complete(spark, tmp_path):
    asked = []

    def build(subjects, broken=("c",)):
        asked.append(sorted(r.subject for r in subjects.collect()))
        value = F.when(F.col("subject").isin(*broken), F.raise_error(F.lit("broken scan"))).otherwise(F.length("subject"))
        return subjects.withColumn("n", value.cast("int"))

    stages = SubjectStages(spark, str(tmp_path), {"a": "n int"})
    assert stages.run("a", ["001", "b", "c", "d"], build) == ["001", "b", "d"]
    assert set(stages.failed) == {"c"} and stages.failed["c"].startswith("a: ")
    assert sorted(map(tuple, stages.read("a").collect())) == [("001", 3), ("b", 1), ("d", 1)]
    asked.clear()
    later = SubjectStages(spark, str(tmp_path), {"a": "n int"})
    assert later.run("a", ["001", "b", "c", "d", "e"], lambda s: build(s, ("none",))) == ["001", "b", "c", "d", "e"]
    assert asked == [["c", "e"]] and later.read("a").count() == 5
    # Results without a record are not read.
    spark.createDataFrame([("z", 1)], "subject string, n int").write.partitionBy("subject").parquet(str(tmp_path / "a" / "unfinished"))
    assert later.read("a").count() == 5
