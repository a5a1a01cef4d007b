"""Settings that the jobs bring along."""

from __future__ import annotations

import pyarrow as pa

from voxsky.llm.common import table


def test_wide_rows_reach_python_a_few_at_a_time(spark, tmp_path):
    spark.range(0, 30, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    found = [r.size for r in table(spark, str(tmp_path), "documents").mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 8_000_000
