import contextlib
import io
import os

import pytest

from tallyloom.operators import periods
from tallyloom.plans import archive_reports, feed_reports, hr_reports
from tallyloom.sources.tables import read_table, write_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_pushes_year_range_and_prunes_columns(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    emp, sal = read_table(spark, folder, "employees_src"), read_table(spark, folder, "salaries_src")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plan_test LOCATION '{scratch}/db'")
    write_table(spark, periods.curated_employees(emp, sal), "plan_test", "employees",
                f"{scratch}/employees")
    write_table(spark, periods.closed_salaries(sal), "plan_test", "salaries",
                f"{scratch}/salaries")
    report = periods.short_period_report(spark.table("plan_test.employees"),
                                         spark.table("plan_test.salaries"), year=1985)
    text = plan_text(report)
    assert "GreaterThanOrEqual(to_date,1985-01-01)" in text
    assert "LessThan(to_date,1986-01-01)" in text
    emp_schema = [line for line in text.splitlines()
                  if "ReadSchema" in line and "first_name" in line][0]
    assert "birth_date" not in emp_schema and "hire_date" not in emp_schema
    assert "salary:" not in text


def test_hashtag_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(feed_reports.hashtag_counts(spark, os.path.join(data_dir, "sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "kind" in schema and "entities" in schema
    for unused in (",text:", "author", "retweet_of_id", "limit_track"):
        assert unused not in schema


JOBS = [getattr(m, n) for m, names in [
    (feed_reports, ["hashtag_counts", "hashtag_pairs", "author_status_counts",
                    "word_counts", "top_words", "approx_frequent_words",
                    "hashtag_trend_forecast", "recurring_sentences"]),
    (hr_reports, ["salary_period_overlaps", "employment_spans", "current_salaries",
                  "short_periods_all_years"]),
    (archive_reports, ["decode_tweet_archive", "archive_daily_tweet_counts",
                       "archive_duplicate_lines"])] for n in names]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in text
