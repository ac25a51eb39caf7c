"""HR warehouse transforms over employee rows and salary periods.

Salary periods arrive with an exclusive end (``to_date`` is the first day after
the period; ``9999-01-01`` marks an open period). The curated salaries table
closes each period by moving the end back one day.

Aggregations run before joins wherever the result allows it: the hire date is
one ``min`` per employee, taken before the join to the employee rows, so every
join sees at most a handful of rows per key even when one employee owns a large
share of all salary rows. Partial (map-side) aggregation absorbs such hot keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import close_period_end, period_days

EMPLOYEE_COLUMNS = ("emp_no", "birth_date", "first_name", "last_name", "gender")
SALARY_COLUMNS = ("emp_no", "salary", "from_date", "to_date")
OPEN_END = dt.date(9999, 1, 1)


def hire_dates(salaries: DataFrame) -> DataFrame:
    """Earliest non-null salary start per employee number (NULL if none)."""
    return salaries.groupBy("emp_no").agg(F.min("from_date").alias("hire_date"))


def curated_employees(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct employee rows of employees that have a salary row, plus hire date.

    Identical rows collapse (NULLs group together); rows that share an
    employee number but differ elsewhere stay apart, each with the same hire
    date. Employees without salary rows drop out, as the inner join demands.
    """
    rows = employees.select(*EMPLOYEE_COLUMNS).distinct()
    return (rows.join(hire_dates(salaries), "emp_no", "inner")
            .select(*EMPLOYEE_COLUMNS, "hire_date"))


def closed_salaries(salaries: DataFrame, days: int = 1) -> DataFrame:
    """Every salary row with its period end moved back ``days`` days."""
    return salaries.select("emp_no", "salary", "from_date",
                           close_period_end("to_date", days).alias("to_date"))


def period_lengths(closed: DataFrame) -> DataFrame:
    """Distinct closed periods with signed length in days and weeks and end year."""
    days = period_days("to_date", "from_date")
    return (closed.select("emp_no", "from_date", "to_date").distinct()
            .select("emp_no", "from_date", "to_date",
                    days.alias("days"), (days / 7).alias("weeks"),
                    F.year("to_date").alias("end_year")))


def short_periods(closed: DataFrame, weeks: int = 2, year: int | None = None
                  ) -> DataFrame:
    """Distinct closed periods shorter than ``weeks`` weeks (negatives included).

    With ``year`` only periods whose closed end falls in that year are kept,
    written as a half-open date range so the scan of a stored table can skip
    data by min/max statistics. A NULL date fails every test.
    """
    periods = closed.select("emp_no", "from_date", "to_date")
    if year is not None:
        periods = periods.where((F.col("to_date") >= F.lit(dt.date(year, 1, 1)))
                                & (F.col("to_date") < F.lit(dt.date(year + 1, 1, 1))))
    periods = periods.where(period_days("to_date", "from_date") / 7 < weeks)
    return periods.distinct()


def short_period_report(curated: DataFrame, closed: DataFrame, weeks: int = 2,
                        year: int | None = 1985, with_year: bool = False) -> DataFrame:
    """Employees with a salary period under ``weeks`` weeks ending in ``year``.

    One row per matching curated employee row and short period: an employee
    may appear several times, and a long-serving employee with one short
    period appears. ``year=None`` reports every year; ``with_year`` adds the
    period's end year as ``end_year``.
    """
    periods = short_periods(closed, weeks, year)
    people = curated.select("emp_no", "first_name", "last_name")
    cols = ["emp_no", "first_name", "last_name", "from_date", "to_date"]
    out = people.join(periods, "emp_no", "inner")
    if with_year:
        return out.select(*cols, F.year("to_date").alias("end_year"))
    return out.select(*cols)


def short_period_counts_by_year(closed: DataFrame, weeks: int = 2) -> DataFrame:
    """Per end year: number of distinct short periods and of their employees."""
    periods = (closed.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
               .transform(lambda d: short_periods(d, weeks)))
    return (periods.groupBy(F.year("to_date").alias("end_year"))
            .agg(F.count(F.lit(1)).alias("short_periods"),
                 F.countDistinct("emp_no").alias("employees")))


def earliest_salary_start(salaries: DataFrame) -> DataFrame:
    """Per employee number in the salary rows: first start and row count."""
    return salaries.groupBy("emp_no").agg(F.min("from_date").alias("first_from_date"),
                                          F.count(F.lit(1)).alias("periods"))


def employee_numbers(df: DataFrame) -> DataFrame:
    """Distinct employee numbers, deduplicated map-side before any shuffle."""
    return df.select("emp_no").distinct()


def employees_without_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    return employee_numbers(employees).join(employee_numbers(salaries), "emp_no",
                                            "left_anti")


def orphan_salary_rows(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary rows whose employee number has no employee row, repeats kept."""
    return (salaries.select(*SALARY_COLUMNS)
            .join(employee_numbers(employees), "emp_no", "left_anti"))


def current_salaries(employees: DataFrame, salaries: DataFrame,
                     open_end: dt.date = OPEN_END) -> DataFrame:
    """Salary of each employee's open period with the latest start.

    Ties on the start take the largest salary; a NULL start loses to any date.
    ``max`` over a (from_date, salary) struct does both in one partial
    aggregate, with no per-employee sort.
    """
    best = (salaries.where((F.col("to_date") == F.lit(open_end))
                           & F.col("salary").isNotNull())
            .groupBy("emp_no")
            .agg(F.max(F.struct("from_date", "salary")).alias("best")))
    return (best.join(employee_numbers(employees), "emp_no", "left_semi")
            .select("emp_no", F.col("best.salary").alias("salary"),
                    F.col("best.from_date").alias("from_date")))


def hires_per_year(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employees (present in both tables) hired per calendar year."""
    hired = (hire_dates(salaries.where(F.col("from_date").isNotNull()))
             .join(employee_numbers(employees), "emp_no", "left_semi"))
    return (hired.groupBy(F.year("hire_date").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("hires")))


def monthly_payroll(curated: DataFrame, closed: DataFrame) -> DataFrame:
    """Headcount and payroll on the last day of every month, from the curated tables.

    Counts periods with a salary and both dates, not ending before they start, of
    employees in ``curated``. Of several periods of one employee that cover the day, the
    one with the latest start counts, on a tie the largest salary. Months run from the
    earliest to the latest start, those without staff included. A period adds one row
    for each month end that it covers, summed up per employee before the shuffle.
    """
    periods = (closed.where(F.col("salary").isNotNull() & (F.col("from_date") <= F.col("to_date")))
               .join(employee_numbers(curated), "emp_no", "left_semi"))
    first, last = periods.agg(F.trunc(F.min("from_date"), "MM"), F.trunc(F.max("from_date"), "MM")).first()
    months = closed.sparkSession.createDataFrame([(first, last)], "first date, last date").select(
        F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    start = F.trunc("from_date", "MM")
    # The month before the one that holds the day after the period.
    final = F.least(F.add_months(F.trunc(F.date_add("to_date", 1), "MM"), -1), F.lit(last))
    covered = periods.select("emp_no", "from_date", "salary", start.alias("start"), final.alias("final")).where(
        "start <= final").select("emp_no", "from_date", "salary",
                                 F.explode(F.expr("sequence(start, final, INTERVAL 1 MONTH)")).alias("month"))
    paid = (covered.groupBy("month", "emp_no").agg(F.max(F.struct("from_date", "salary")).alias("pay"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("headcount"), F.sum("pay.salary").alias("payroll")))
    return months.join(paid, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("headcount", "payroll")])


def salary_changes(salaries: DataFrame) -> DataFrame:
    """Raise history: change against the previous period of the same employee.

    One salary per (employee, start), the largest when several exist; rows
    with a NULL start or salary are ignored. The ratio is NULL when the
    previous salary is zero. The per-start aggregate runs first, so the
    window sees at most one row per employee and calendar day however many
    raw rows an employee has.
    """
    per_start = (salaries.where(F.col("from_date").isNotNull() & F.col("salary").isNotNull())
                 .groupBy("emp_no", "from_date").agg(F.max("salary").alias("salary")))
    w = Window.partitionBy("emp_no").orderBy("from_date")
    prev = F.col("previous_salary")
    change = F.col("salary") - prev
    return (per_start.withColumn("previous_salary", F.lag("salary").over(w))
            .where(prev.isNotNull())
            .select("emp_no", "from_date", "previous_salary", "salary",
                    change.alias("change"),
                    F.try_divide(change.cast("double"), prev).alias("change_ratio")))


def salary_period_overlaps(salaries: DataFrame) -> DataFrame:
    """Pairs of distinct periods of one employee that share at least one day.

    Periods are half-open ``[from_date, to_date)``. Sorted by (from, to), the
    partners of period ``i`` that come after it are exactly the periods
    ``i+1 .. j`` where ``j`` counts the periods starting before ``i`` ends. ``j``
    comes from one running count over starts and ends, and each partner is then
    fetched by an equi-join on its index, so only overlapping pairs are ever
    produced -- never every pair of an employee's periods.
    """
    periods = (salaries.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
                              & (F.col("from_date") < F.col("to_date")))
               .select("emp_no", "from_date", "to_date").distinct())
    by_start = Window.partitionBy("emp_no").orderBy("from_date", "to_date")
    indexed = periods.withColumn("idx", F.row_number().over(by_start))
    # Ends sort before starts on the same day: a period starting on another's
    # (exclusive) end day does not overlap it.
    events = indexed.select("emp_no", F.col("from_date").alias("day"), F.lit(1).alias("kind"),
                            F.lit(1).alias("is_start"), "idx").unionByName(
        indexed.select("emp_no", F.col("to_date").alias("day"), F.lit(0).alias("kind"),
                       F.lit(0).alias("is_start"), "idx"))
    running = Window.partitionBy("emp_no").orderBy("day", "kind", "idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = (events.withColumn("started", F.sum("is_start").over(running))
             .where(F.col("is_start") == 0)
             .where(F.col("started") > F.col("idx"))
             .select("emp_no", F.col("idx").alias("a_idx"),
                     F.explode(F.sequence(F.col("idx") + 1, F.col("started")))
                     .alias("b_idx")))
    a = indexed.select("emp_no", F.col("idx").alias("a_idx"),
                       F.col("from_date").alias("a_from"), F.col("to_date").alias("a_to"))
    b = indexed.select("emp_no", F.col("idx").alias("b_idx"),
                       F.col("from_date").alias("b_from"), F.col("to_date").alias("b_to"))
    pairs = reach.join(a, ["emp_no", "a_idx"]).join(b, ["emp_no", "b_idx"])
    return pairs.select(
        "emp_no", "a_from", "a_to", "b_from", "b_to",
        F.datediff(F.least("a_to", "b_to"), F.greatest("a_from", "b_from"))
        .alias("overlap_days"))


def employment_spans(salaries: DataFrame) -> DataFrame:
    """Merge each employee's overlapping or touching periods into spans.

    Periods are closed ranges ``[from_date, to_date]`` with ``from <= to``.
    Periods with one start are first merged into the longest of them, so the
    window holds one row per calendar day at most, then a running maximum of the
    end over earlier periods marks where a new span starts (a gap), and a running
    sum of those marks numbers the spans.
    """
    periods = (salaries.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
                              & (F.col("from_date") <= F.col("to_date")))
               .groupBy("emp_no", "from_date")
               .agg(F.max("to_date").alias("to_date"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("emp_no").orderBy("from_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max("to_date").over(before)
    marked = periods.withColumn(
        "gap", F.when(reach.isNull() | (F.col("from_date") > reach), 1).otherwise(0))
    spans = marked.withColumn("span", F.sum("gap").over(upto))
    return (spans.groupBy("emp_no", "span")
            .agg(F.min("from_date").alias("span_from"), F.max("to_date").alias("span_to"),
                 F.sum("n").alias("periods"))
            .select("emp_no", "span_from", "span_to", "periods"))
