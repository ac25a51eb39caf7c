"""Row validation for the HR source tables: every reason that applies, per row.

Each distinct source row is reported once per reason, with ``copies`` = how
often the identical row occurs. Cross-row facts (orphans, conflicts, missing
salaries) come from small per-key aggregates joined back to the distinct rows,
so a key that owns many rows is pre-aggregated map-side and never gathered
into one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.periods import EMPLOYEE_COLUMNS, SALARY_COLUMNS, employee_numbers


def _reasons(*flags: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in flags]))


def quarantined_rows(flagged: DataFrame, keys) -> DataFrame:
    """One row per flagged row and reason, with the row's copies."""
    return flagged.select(*keys, F.explode("reasons").alias("reason"), "copies")


def clean_rows(flagged: DataFrame, keys) -> DataFrame:
    """Distinct rows with no reason (such a row occurs once)."""
    return flagged.where(F.size("reasons") == 0).select(*keys)


def _flag(rows: DataFrame, keys: tuple[str, ...], reasons: Column) -> DataFrame:
    return rows.select(*keys, "copies", reasons.alias("reasons"))


def validate_salaries(employees: DataFrame, salaries: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) salary rows; see :func:`flag_salaries`."""
    flagged = flag_salaries(employees, salaries)
    return quarantined_rows(flagged, SALARY_COLUMNS), clean_rows(flagged, SALARY_COLUMNS)


def flag_salaries(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct salary rows with ``copies`` and the array of ``reasons`` that apply.

    Reasons: ``null_field`` (salary, from_date or to_date NULL),
    ``end_before_start``, ``orphan`` (employee number unknown), ``repeated``
    (identical row more than once) and ``conflicting_salary`` (another row of
    the same employee and period has a different non-null salary; periods with
    NULL dates compare equal, as in grouping). Clean rows have no reason.
    """
    rows = salaries.groupBy(*SALARY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = employee_numbers(employees).withColumn("_known", F.lit(True))
    per_period = (rows.where(F.col("salary").isNotNull())
                  .groupBy("emp_no", "from_date", "to_date")
                  .agg(F.count(F.lit(1)).alias("_salaries"))
                  .select(F.col("emp_no").alias("_e"), F.col("from_date").alias("_f"),
                          F.col("to_date").alias("_t"), "_salaries"))
    joined = (rows.join(known, "emp_no", "left")
              .join(per_period, (F.col("emp_no") == F.col("_e"))
                    & F.col("from_date").eqNullSafe(F.col("_f"))
                    & F.col("to_date").eqNullSafe(F.col("_t")), "left"))
    salary, start, end = F.col("salary"), F.col("from_date"), F.col("to_date")
    reasons = _reasons(
        (salary.isNull() | start.isNull() | end.isNull(), "null_field"),
        (end < start, "end_before_start"),
        (F.col("_known").isNull(), "orphan"),
        (F.col("copies") > 1, "repeated"),
        (salary.isNotNull() & (F.col("_salaries") > 1), "conflicting_salary"))
    return _flag(joined, SALARY_COLUMNS, reasons)


def validate_employees(employees: DataFrame, salaries: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) employee rows; see :func:`flag_employees`."""
    flagged = flag_employees(employees, salaries)
    return (quarantined_rows(flagged, EMPLOYEE_COLUMNS),
            clean_rows(flagged, EMPLOYEE_COLUMNS))


def flag_employees(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct employee rows with ``copies`` and the array of ``reasons`` that apply.

    Reasons: ``null_field`` (birth_date, first_name, last_name or gender NULL),
    ``repeated``, ``conflicting`` (another row with the same employee number
    differs somewhere; NULLs compare equal), ``bad_gender`` (not exactly ``M``
    or ``F``, NULL excluded) and ``no_salary``. Text compares exactly.
    """
    rows = employees.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    variants = rows.groupBy("emp_no").agg(F.count(F.lit(1)).alias("_variants"))
    paid = employee_numbers(salaries).withColumn("_paid", F.lit(True))
    joined = rows.join(variants, "emp_no", "inner").join(paid, "emp_no", "left")
    gender = F.col("gender")
    reasons = _reasons(
        (F.col("birth_date").isNull() | F.col("first_name").isNull()
         | F.col("last_name").isNull() | gender.isNull(), "null_field"),
        (F.col("copies") > 1, "repeated"),
        (F.col("_variants") > 1, "conflicting"),
        (gender.isNotNull() & ~gender.isin("M", "F"), "bad_gender"),
        (F.col("_paid").isNull(), "no_salary"))
    return _flag(joined, EMPLOYEE_COLUMNS, reasons)
