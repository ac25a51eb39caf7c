"""Text column expressions: tokenising, blank detection and record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines made only of white space (Unicode White_Space, so tabs and no-break
# spaces count) carry no record.
_BLANK = r"(?U)^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_spaces(text: Column | str) -> Column:
    """Words of a text: split on U+0020 only, empty pieces dropped.

    Case, punctuation, tabs, newlines and no-break spaces stay inside words and
    nothing is normalised, so ``'\\ta  b'`` gives ``['\\ta', 'b']``. A NULL text
    gives a NULL array, which ``explode`` turns into no rows.
    """
    return F.array_remove(F.split(_col(text), " "), "")


def blank_text(text: Column | str) -> Column:
    """True when the text is empty or only white space (NULL stays NULL)."""
    return _col(text).rlike(_BLANK)


def record_line(key: Column | str, count: Column | str, sep: str = ",") -> Column:
    """Delimited record text ``key<sep>count`` with no quoting or escaping.

    A NULL key becomes empty text, so the line never disappears, and splitting
    at the last separator gives the key and the count back.
    """
    return F.concat(F.coalesce(_col(key), F.lit("")), F.lit(sep),
                    _col(count).cast("string"))


def parse_record_line(line: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Inverse of :func:`record_line`: (key, count) split at the last separator."""
    line = _col(line)
    pos = F.length(line) - F.locate(sep, F.reverse(line)) + 1
    key = F.substring(line, F.lit(1), pos - 1)
    count = F.substring(line, pos + 1, F.length(line)).cast("bigint")
    return key, count
