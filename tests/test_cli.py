import os

from tallyloom.cli import main


def test_cli_writes_a_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["notice_counts", os.path.join(data_dir, "sf0.001"), out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "status_feed.parquet")).count()
