"""Write-once batch attempts: the newest complete attempt is read, half-written ones never."""

import os

from ledgerlens.sources.attempts import latest_attempt, write_attempt


def test_newest_complete_attempt_wins(spark, scratch):
    batch = os.path.join(scratch, "batch=0")
    assert latest_attempt(spark, batch) is None
    first = write_attempt(spark.createDataFrame([(1,)], "x int"), batch)
    second = write_attempt(spark.createDataFrame([(2,)], "x int"), batch)
    def name(path):
        return path.rstrip("/").rsplit("/", 1)[-1]

    assert name(latest_attempt(spark, batch)) == name(second) and first != second
    # An attempt whose write never finished (no _SUCCESS marker) is ignored.
    os.makedirs(os.path.join(batch, "attempt=999999999999999-unfinished"))
    assert name(latest_attempt(spark, batch)) == name(second)
    assert [r.x for r in spark.read.parquet(latest_attempt(spark, batch)).collect()] == [2]
