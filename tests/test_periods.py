import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import periods
from tallyloom.operators.validation import validate_employees, validate_salaries

D = dt.date.fromisoformat

# Invented employee rows: a repeated row (1), a long-serving employee (4), one
# with no salary (6) and one whose only period has no end (8).
EMPLOYEES = [
    (1, D("1960-01-01"), "Ada", "Stone", "F"), (1, D("1960-01-01"), "Ada", "Stone", "F"),
    (2, D("1961-02-02"), "Ben", "Reed", "M"), (3, D("1962-03-03"), "Cy", "Marsh", "M"),
    (4, D("1963-04-04"), "Dee", "Frost", "F"), (5, D("1964-05-05"), "Eli", "Brook", "M"),
    (6, D("1955-06-06"), "Fay", "Wood", "F"), (7, D("1956-07-07"), "Gus", "Hill", "M"),
    (8, D("1957-08-08"), "Hal", "Lake", "M"),
]
SALARIES = [
    (1, 40000, "1985-03-01", "1985-03-15"), (2, 41000, "1985-03-01", "1985-03-16"),
    (3, 42000, "1985-06-01", "1985-06-01"), (4, 43000, "1985-12-25", "1986-01-01"),
    (4, 44000, "1986-01-01", "9999-01-01"), (5, 45000, "1985-12-25", "1986-01-02"),
    (7, 46000, "1985-02-01", "1985-02-05"), (7, 46500, "1985-02-01", "1985-02-05"),
    (7, 47000, "1985-09-01", "1985-09-03"), (8, 48000, "1985-04-01", None),
    (99, 49000, "1985-03-01", "1985-03-05"),
]
EMP_SCHEMA = "emp_no bigint, birth_date date, first_name string, last_name string, gender string"
SAL_SCHEMA = "emp_no bigint, salary int, from_date date, to_date date"


def frames(spark):
    emp = spark.createDataFrame(EMPLOYEES, EMP_SCHEMA)
    sal = spark.createDataFrame(
        [(e, s, D(f), D(t) if t else None) for e, s, f, t in SALARIES], SAL_SCHEMA)
    return emp, sal


def test_curated_tables(spark):
    emp, sal = frames(spark)
    curated = {r.emp_no: r.hire_date for r in periods.curated_employees(emp, sal).collect()}
    assert len(periods.curated_employees(emp, sal).collect()) == 7
    assert curated == {1: D("1985-03-01"), 2: D("1985-03-01"), 3: D("1985-06-01"),
                       4: D("1985-12-25"), 5: D("1985-12-25"), 7: D("1985-02-01"),
                       8: D("1985-04-01")}
    closed = periods.closed_salaries(sal).collect()
    assert len(closed) == 11
    assert {r.to_date for r in closed if r.emp_no == 4} == {D("1985-12-31"), D("9998-12-31")}
    assert [r.to_date for r in closed if r.emp_no == 8] == [None]


def test_short_period_report(spark):
    emp, sal = frames(spark)
    report = periods.short_period_report(periods.curated_employees(emp, sal),
                                         periods.closed_salaries(sal), weeks=2, year=1985)
    got = sorted((r.emp_no, r.from_date.isoformat(), r.to_date.isoformat())
                 for r in report.collect())
    assert got == [(1, "1985-03-01", "1985-03-14"), (3, "1985-06-01", "1985-05-31"),
                   (4, "1985-12-25", "1985-12-31"), (7, "1985-02-01", "1985-02-04"),
                   (7, "1985-09-01", "1985-09-02")]


def _brute_overlaps(rows):
    periods_ = sorted({(e, f, t) for e, _, f, t in rows if f and t and f < t})
    out = set()
    for a, b in itertools.combinations(periods_, 2):
        if a[0] == b[0] and a[1] < b[2] and b[1] < a[2]:
            lo, hi = min(a, b), max(a, b)
            out.add((a[0], lo[1], lo[2], hi[1], hi[2],
                     (min(a[2], b[2]) - max(a[1], b[1])).days))
    return out


def test_overlaps_match_brute_force(spark):
    rows = [(1, 1, D("2000-01-01"), D("2000-03-01")), (1, 1, D("2000-02-01"), D("2000-02-10")),
            (1, 2, D("2000-02-05"), D("2000-04-01")), (1, 3, D("2000-03-01"), D("2000-05-01")),
            (1, 3, D("2000-03-01"), D("2000-05-01")), (2, 1, D("2001-01-01"), D("2001-01-02")),
            (2, 1, D("2001-01-02"), D("2001-01-03")), (2, 1, D("2001-01-05"), D("2001-01-01")),
            (3, 1, None, D("2001-01-03")), (3, 1, D("2001-01-01"), D("2001-01-09")),
            (3, 1, D("2001-01-01"), D("2001-01-04"))]
    df = spark.createDataFrame(rows, SAL_SCHEMA)
    got = {tuple(r) for r in periods.salary_period_overlaps(df).collect()}
    assert got == _brute_overlaps(rows)


def _brute_spans(rows):
    by_emp = {}
    for e, _, f, t in rows:
        if f and t and f <= t:
            by_emp.setdefault(e, []).append((f, t))
    out = set()
    for e, ps in by_emp.items():
        ps.sort()
        cur = None
        for f, t in ps:
            if cur and f <= cur[1]:
                cur = [cur[0], max(cur[1], t), cur[2] + 1]
            else:
                if cur:
                    out.add((e, cur[0], cur[1], cur[2]))
                cur = [f, t, 1]
        out.add((e, cur[0], cur[1], cur[2]))
    return out


def test_spans_match_brute_force(spark):
    rows = [(1, 1, D("2000-01-01"), D("2000-02-01")), (1, 1, D("2000-02-01"), D("2000-03-01")),
            (1, 1, D("2000-02-01"), D("2000-03-01")), (1, 1, D("2000-05-01"), D("2000-06-01")),
            (1, 1, D("2000-05-10"), D("2000-05-12")), (2, 1, D("2001-01-01"), D("2001-01-01")),
            (2, 1, D("2001-01-03"), D("2001-01-02")), (3, 1, None, D("2001-01-03"))]
    df = spark.createDataFrame(rows, SAL_SCHEMA)
    got = {tuple(r) for r in periods.employment_spans(df).collect()}
    assert got == _brute_spans(rows)


def test_current_salary_and_changes(spark):
    rows = [(1, 10, D("2000-01-01"), D("9999-01-01")), (1, 30, D("2001-01-01"), D("9999-01-01")),
            (1, 20, D("2001-01-01"), D("9999-01-01")), (2, 5, None, D("9999-01-01")),
            (2, None, D("2002-01-01"), D("9999-01-01")), (3, 7, D("2000-01-01"), D("2001-01-01"))]
    emp = spark.createDataFrame([(1, None, "a", "b", "M"), (2, None, "c", "d", "F"),
                                 (3, None, "e", "f", "F")], EMP_SCHEMA)
    df = spark.createDataFrame(rows, SAL_SCHEMA)
    current = {r.emp_no: (r.salary, r.from_date) for r in
               periods.current_salaries(emp, df).collect()}
    assert current == {1: (30, D("2001-01-01")), 2: (5, None)}
    zero = spark.createDataFrame([(4, 0, D("2000-01-01"), None), (4, 10, D("2001-01-01"), None)],
                                 SAL_SCHEMA)
    change = periods.salary_changes(zero).collect()
    assert [(r.previous_salary, r.salary, r.change, r.change_ratio) for r in change] == [
        (0, 10, 10, None)]


def test_salary_validation_reasons(spark):
    emp = spark.createDataFrame([(1, None, "a", "b", "M")], EMP_SCHEMA)
    rows = [(1, 10, D("2000-01-01"), D("2001-01-01")), (1, 10, D("2000-01-01"), D("2001-01-01")),
            (1, 12, D("2000-01-01"), D("2001-01-01")), (1, None, D("2002-01-01"), D("2001-01-01")),
            (2, 5, D("2000-01-01"), D("2000-02-01")), (1, 9, D("2003-01-01"), D("2004-01-01"))]
    quarantined, clean = validate_salaries(emp, spark.createDataFrame(rows, SAL_SCHEMA))
    got = sorted((r.emp_no, r.salary, r.reason, r.copies) for r in quarantined.collect()
                 if r.salary is not None)
    assert got == [(1, 10, "conflicting_salary", 2), (1, 10, "repeated", 2),
                   (1, 12, "conflicting_salary", 1), (2, 5, "orphan", 1)]
    nulls = sorted(r.reason for r in quarantined.collect() if r.salary is None)
    assert nulls == ["end_before_start", "null_field"]
    assert [(r.emp_no, r.salary) for r in clean.collect()] == [(1, 9)]


def test_employee_validation_reasons(spark):
    emp = spark.createDataFrame(
        [(1, D("1960-01-01"), "a", "b", "M"), (1, D("1960-01-01"), "a", "b", "M"),
         (2, D("1960-01-01"), "c", "d", "f"), (3, None, "e", "f", "F"),
         (3, None, "e", "f ", "F"), (4, D("1960-01-01"), "g", "h", "F")], EMP_SCHEMA)
    sal = spark.createDataFrame([(1, 1, None, None), (2, 1, None, None), (3, 1, None, None)],
                                SAL_SCHEMA)
    quarantined, _ = validate_employees(emp, sal)
    got = sorted((r.emp_no, r.last_name, r.reason, r.copies) for r in quarantined.collect())
    assert got == [(1, "b", "repeated", 2), (2, "d", "bad_gender", 1),
                   (3, "f", "conflicting", 1), (3, "f", "null_field", 1),
                   (3, "f ", "conflicting", 1), (3, "f ", "null_field", 1),
                   (4, "h", "no_salary", 1)]


def test_period_lengths_keep_nulls(spark):
    _, sal = frames(spark)
    lengths = periods.period_lengths(periods.closed_salaries(sal))
    row = lengths.where(F.col("emp_no") == 8).collect()[0]
    assert (row.days, row.weeks, row.end_year) == (None, None, None)
    row = lengths.where(F.col("emp_no") == 3).collect()[0]
    assert (row.days, row.weeks, row.end_year) == (-1, -1 / 7, 1985)


def _payroll_by_hand(people, periods):
    import calendar

    valid = {p for p in periods if None not in p and p[2] <= p[3] and p[0] in people}
    if not valid:
        return {}
    month, last = (f(p[2] for p in valid).replace(day=1) for f in (min, max))
    out = {}
    while month <= last:
        day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        best = {}
        for emp, salary, start, end in valid:
            if start <= day <= end:
                best[emp] = max(best.get(emp, (start, salary)), (start, salary))
        out[month] = (len(best), sum(s for _, s in best.values()))
        month = day + dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_monthly_payroll_matches_a_count_by_hand(spark, data_dir, folder):
    if folder:
        employees = spark.read.parquet(f"{data_dir}/{folder}/employees_src.parquet")
        salaries = spark.read.parquet(f"{data_dir}/{folder}/salaries_src.parquet")
    else:
        employees = spark.createDataFrame([], "emp_no bigint, birth_date date, first_name string, "
                                              "last_name string, gender string")
        salaries = spark.createDataFrame([], "emp_no bigint, salary int, from_date date, to_date date")
    closed = periods.closed_salaries(salaries)
    got = periods.monthly_payroll(periods.curated_employees(employees, salaries), closed)
    want = _payroll_by_hand({r.emp_no for r in employees.collect()}, {tuple(r) for r in closed.collect()})
    assert {r.month: (r.headcount, r.payroll) for r in got.collect()} == want
