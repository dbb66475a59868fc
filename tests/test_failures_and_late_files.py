"""Failing checks stay alone, and late files of a stream are read."""

import os
import time

from ledgerline.operators.checks import Check, run_suite
from ledgerline.streaming.sales import read_landing


def test_a_check_that_fails_to_run_leaves_the_others(spark):
    rows = spark.createDataFrame([("1",), ("x",)], "t string")
    checks = [Check("found", "t = 'x'"), Check("cast", "cast(t as int) = 1"), Check("column", "nothing = 1"), Check("none", "t = 'y'", False)]
    result = run_suite(spark, rows, checks)
    assert [tuple(r) for r in result.report.collect()] == [
        ("found", "positive", 1, True), ("cast", "positive", None, False),
        ("column", "positive", None, False), ("none", "negative", 0, True),
    ]
    assert (result.passed, result.failed) == (2, 2)


def test_streams_read_files_that_arrive_weeks_late(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "n bigint")
    landing = tmp_path / "landing"
    seen = set()
    for days_late in (0, 30):
        rows.coalesce(1).write.mode("append").parquet(str(landing))
        (new,) = {n for n in os.listdir(landing) if n.startswith("part-")} - seen
        seen.add(new)
        stamp = time.time() - days_late * 86400
        os.utime(landing / new, (stamp, stamp))
        query = (
            read_landing(spark, str(landing), rows.schema, 1)
            .writeStream.format("parquet")
            .option("path", str(tmp_path / "out"))
            .option("checkpointLocation", str(tmp_path / "progress"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
