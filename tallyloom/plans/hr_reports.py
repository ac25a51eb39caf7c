"""HR reports computed straight from the exported source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import periods, validation
from tallyloom.plans.warehouse import open_warehouse
from tallyloom.sources.tables import read_table, stored, write_table


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees_src")


def _salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salaries_src")


def salary_period_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct closed periods with days, weeks and end year."""
    return periods.period_lengths(periods.closed_salaries(_salaries(spark, folder)))


def earliest_salary_start(spark: SparkSession, folder: str) -> DataFrame:
    return periods.earliest_salary_start(_salaries(spark, folder))


def short_periods_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The short-period report for every end year, with the year as a column."""
    employees, salaries = _employees(spark, folder), _salaries(spark, folder)
    return periods.short_period_report(periods.curated_employees(employees, salaries),
                                       periods.closed_salaries(salaries),
                                       weeks=2, year=None, with_year=True)


def short_period_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return periods.short_period_counts_by_year(
        periods.closed_salaries(_salaries(spark, folder)))


def employees_without_salary(spark: SparkSession, folder: str) -> DataFrame:
    return periods.employees_without_salary(_employees(spark, folder),
                                            _salaries(spark, folder))


def orphan_salary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return periods.orphan_salary_rows(_employees(spark, folder), _salaries(spark, folder))


def current_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return periods.current_salaries(_employees(spark, folder), _salaries(spark, folder))


def salary_period_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return periods.salary_period_overlaps(_salaries(spark, folder))


def employment_spans(spark: SparkSession, folder: str) -> DataFrame:
    return periods.employment_spans(_salaries(spark, folder))


def hires_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return periods.hires_per_year(_employees(spark, folder), _salaries(spark, folder))


def salary_changes(spark: SparkSession, folder: str) -> DataFrame:
    return periods.salary_changes(_salaries(spark, folder))


def _write_split(spark: SparkSession, flagged: DataFrame, keys, name: str) -> DataFrame:
    """Write quarantined and clean rows to two tables; return the quarantine table.

    The flagged rows feed both, so they are stored once first.
    """
    wh = open_warehouse(spark)
    flagged = stored(flagged, f"{name}-flagged")
    table = write_table(spark, validation.quarantined_rows(flagged, keys), wh.database,
                        f"{name}_quarantine", wh.location(f"{name}_quarantine"), "parquet")
    write_table(spark, validation.clean_rows(flagged, keys), wh.database,
                f"{name}_clean", wh.location(f"{name}_clean"), "parquet")
    return spark.table(table)


def salary_rows_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bad salary rows to a side table and clean rows to another.

    Returns the quarantine table: one row per distinct bad row and reason.
    """
    flagged = validation.flag_salaries(_employees(spark, folder), _salaries(spark, folder))
    return _write_split(spark, flagged, validation.SALARY_COLUMNS, "salaries")


def employee_rows_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bad employee rows to a side table; returns that table."""
    flagged = validation.flag_employees(_employees(spark, folder), _salaries(spark, folder))
    return _write_split(spark, flagged, validation.EMPLOYEE_COLUMNS, "employees")


# Equivalent SQL (DuckDB) stating what the reports above return, over views
# named after the source tables. Used by the tests as independent oracles.

CLOSED_PERIODS = "(SELECT emp_no, salary, from_date, to_date - 1 AS to_date FROM salaries_src)"

CURATED_EMPLOYEES_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, h.hire_date
FROM (SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender FROM employees_src) e
JOIN (SELECT emp_no, min(from_date) AS hire_date FROM salaries_src GROUP BY emp_no) h
  USING (emp_no)"""

SHORT_PERIODS_ALL_YEARS_SQL = f"""
WITH p AS (SELECT DISTINCT emp_no, from_date, to_date FROM {CLOSED_PERIODS}
           WHERE (to_date - from_date) / 7.0 < 2)
SELECT c.emp_no, c.first_name, c.last_name, p.from_date, p.to_date,
       CAST(year(p.to_date) AS INTEGER) AS end_year
FROM ({CURATED_EMPLOYEES_SQL}) c JOIN p USING (emp_no)"""

SHORT_SALARY_PERIODS_REPORT_SQL = f"""
SELECT emp_no, first_name, last_name, from_date, to_date
FROM ({SHORT_PERIODS_ALL_YEARS_SQL}) WHERE end_year = 1985"""

SALARY_PERIOD_LENGTHS_SQL = f"""
SELECT emp_no, from_date, to_date, CAST(to_date - from_date AS INTEGER) AS days,
       CAST(to_date - from_date AS DOUBLE) / 7 AS weeks, CAST(year(to_date) AS INTEGER) AS end_year
FROM (SELECT DISTINCT emp_no, from_date, to_date FROM {CLOSED_PERIODS})"""

EARLIEST_SALARY_START_SQL = """
SELECT emp_no, min(from_date) AS first_from_date, count(*) AS periods
FROM salaries_src GROUP BY emp_no"""

SHORT_PERIOD_COUNTS_BY_YEAR_SQL = f"""
SELECT CAST(year(to_date) AS INTEGER) AS end_year, count(*) AS short_periods,
       count(DISTINCT emp_no) AS employees
FROM (SELECT DISTINCT emp_no, from_date, to_date FROM {CLOSED_PERIODS}
      WHERE to_date - from_date <= 13)
GROUP BY 1"""

EMPLOYEES_WITHOUT_SALARY_SQL = """
SELECT DISTINCT emp_no FROM employees_src
WHERE emp_no NOT IN (SELECT emp_no FROM salaries_src)"""

ORPHAN_SALARY_ROWS_SQL = """
SELECT emp_no, salary, from_date, to_date FROM salaries_src
WHERE emp_no NOT IN (SELECT emp_no FROM employees_src)"""

CURRENT_SALARIES_SQL = """
SELECT emp_no, salary, from_date FROM (
  SELECT emp_no, salary, from_date,
         row_number() OVER (PARTITION BY emp_no
                            ORDER BY from_date DESC NULLS LAST, salary DESC) AS rn
  FROM salaries_src WHERE to_date = DATE '9999-01-01' AND salary IS NOT NULL)
WHERE rn = 1 AND emp_no IN (SELECT emp_no FROM employees_src)"""

SALARY_PERIOD_OVERLAPS_SQL = """
WITH p AS (SELECT DISTINCT emp_no, from_date, to_date FROM salaries_src
           WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND from_date < to_date)
SELECT a.emp_no, a.from_date AS a_from, a.to_date AS a_to, b.from_date AS b_from,
       b.to_date AS b_to,
       CAST(least(a.to_date, b.to_date) - greatest(a.from_date, b.from_date) AS INTEGER)
         AS overlap_days
FROM p a JOIN p b ON a.emp_no = b.emp_no
 AND (a.from_date < b.from_date OR (a.from_date = b.from_date AND a.to_date < b.to_date))
 AND b.from_date < a.to_date AND a.from_date < b.to_date"""

EMPLOYMENT_SPANS_SQL = """
WITH p AS (SELECT emp_no, from_date, to_date, count(*) AS n FROM salaries_src
           WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND from_date <= to_date
           GROUP BY ALL),
m AS (SELECT *, max(to_date) OVER (PARTITION BY emp_no ORDER BY from_date, to_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM p),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR from_date > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY emp_no ORDER BY from_date, to_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
      FROM m)
SELECT emp_no, min(from_date) AS span_from, max(to_date) AS span_to,
       CAST(sum(n) AS BIGINT) AS periods
FROM s GROUP BY emp_no, span"""

HIRES_PER_YEAR_SQL = """
SELECT CAST(year(hire) AS INTEGER) AS hire_year, count(*) AS hires
FROM (SELECT emp_no, min(from_date) AS hire FROM salaries_src WHERE from_date IS NOT NULL
      GROUP BY emp_no)
WHERE emp_no IN (SELECT emp_no FROM employees_src) GROUP BY 1"""

SALARY_CHANGES_SQL = """
WITH p AS (SELECT emp_no, from_date, max(salary) AS salary FROM salaries_src
           WHERE from_date IS NOT NULL AND salary IS NOT NULL GROUP BY emp_no, from_date),
l AS (SELECT *, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date) AS previous_salary
      FROM p)
SELECT emp_no, from_date, previous_salary, salary, salary - previous_salary AS change,
       CASE WHEN previous_salary <> 0
            THEN CAST(salary - previous_salary AS DOUBLE) / previous_salary END AS change_ratio
FROM l WHERE previous_salary IS NOT NULL"""

SALARY_ROWS_VALIDATION_SQL = """
WITH r AS (SELECT emp_no, salary, from_date, to_date, count(*) AS copies
           FROM salaries_src GROUP BY ALL),
c AS (SELECT emp_no, from_date, to_date, count(DISTINCT salary) AS n_salaries
      FROM salaries_src GROUP BY ALL),
f AS (SELECT r.*,
        [CASE WHEN r.salary IS NULL OR r.from_date IS NULL OR r.to_date IS NULL
              THEN 'null_field' END,
         CASE WHEN r.to_date < r.from_date THEN 'end_before_start' END,
         CASE WHEN r.emp_no NOT IN (SELECT emp_no FROM employees_src) THEN 'orphan' END,
         CASE WHEN r.copies > 1 THEN 'repeated' END,
         CASE WHEN r.salary IS NOT NULL AND c.n_salaries > 1 THEN 'conflicting_salary' END]
        AS reasons
      FROM r JOIN c ON r.emp_no = c.emp_no AND r.from_date IS NOT DISTINCT FROM c.from_date
                   AND r.to_date IS NOT DISTINCT FROM c.to_date)
SELECT emp_no, salary, from_date, to_date, reason, copies
FROM (SELECT *, unnest(reasons) AS reason FROM f) WHERE reason IS NOT NULL"""

EMPLOYEE_ROWS_VALIDATION_SQL = """
WITH r AS (SELECT emp_no, birth_date, first_name, last_name, gender, count(*) AS copies
           FROM employees_src GROUP BY ALL),
v AS (SELECT emp_no, count(*) AS variants FROM r GROUP BY emp_no),
f AS (SELECT r.*,
        [CASE WHEN birth_date IS NULL OR first_name IS NULL OR last_name IS NULL
                   OR gender IS NULL THEN 'null_field' END,
         CASE WHEN copies > 1 THEN 'repeated' END,
         CASE WHEN v.variants > 1 THEN 'conflicting' END,
         CASE WHEN gender IS NOT NULL AND gender NOT IN ('M', 'F') THEN 'bad_gender' END,
         CASE WHEN r.emp_no NOT IN (SELECT emp_no FROM salaries_src) THEN 'no_salary' END]
        AS reasons
      FROM r JOIN v USING (emp_no))
SELECT emp_no, birth_date, first_name, last_name, gender, reason, copies
FROM (SELECT *, unnest(reasons) AS reason FROM f) WHERE reason IS NOT NULL"""
