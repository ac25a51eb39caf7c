import pytest
from tallyloom.sources.tables import RcfileUnavailable, write_table


def _matches(pred, v):
    # Evaluate the generated SQL predicate for one integer (or NULL) value.
    expr = pred.replace("emp_no", "v").replace("IS NULL", "is None").replace(" OR ", " or ")
    expr = expr.replace(" AND ", " and ").replace("1 = 1", "True")
    if v is None and "is None" not in expr and expr != "True":
        return False
    if v is None:
        return "is None" in expr or expr == "True"
    return eval(expr.replace("v is None", "False"))


def test_rcfile_needs_hive(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(RcfileUnavailable):
        write_table(spark, df, "default", "rc_test", f"{scratch}/rc", fmt="rcfile")


class _RecordingReader:
    """Stands in for spark.read: records the JDBC calls it receives."""

    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((url, table, predicates, dict(properties or {})))
        if table.startswith("(SELECT MIN"):
            return _Bounds()
        return "frame"


class _Bounds:
    def first(self):
        return {"lo": 1, "hi": 100}


class _StubSession:
    def __init__(self):
        self.read = _RecordingReader()
