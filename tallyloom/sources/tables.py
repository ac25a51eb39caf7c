"""Reading the Parquet tables a job is given, and writing catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and return them read from there.

    Later steps then start from files that outlive any executor, and the rows are
    computed once however often they are used.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RcfileUnavailable(RuntimeError):
    """RCFile tables need a Hive catalog; the session has none."""


def hive_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog database at an explicit location if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def write_table(spark: SparkSession, df: DataFrame, database: str, name: str,
                location: str, fmt: str = "orc", compression: str | None = "snappy"
                ) -> str:
    """Write ``df`` as a table stored at ``location``, replacing any previous one.

    ``fmt`` is ``orc`` or ``parquet`` (written by the data source, then
    registered as an external table over the files), or ``rcfile``, which is a
    Hive storage format: it is created with Hive CTAS and raises
    :class:`RcfileUnavailable` when the session has no Hive catalog instead of
    silently writing another format. Re-running overwrites, never appends. A managed
    table of that name is somebody else's and raises, as dropping it would delete its data.
    """
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}") and spark.catalog.getTable(
            f"{database}.{name}").tableType == "MANAGED":
        raise ValueError(f"{database}.{name} is a managed table and is not replaced")
    fmt = fmt.lower()
    if fmt == "rcfile":
        if not hive_catalog(spark):
            raise RcfileUnavailable(
                f"cannot store {database}.{name} as RCFile: the session has no Hive "
                "catalog (build it with enableHiveSupport())")
        view = f"_tallyloom_ctas_{name}"
        df.createOrReplaceTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} STORED AS RCFILE LOCATION '{location}' "
                  f"AS SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
        return f"{database}.{name}"
    writer = df.write.format(fmt).mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.save(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{location}'")
    return f"{database}.{name}"
