"""Column expressions shared by the operators; all stay JVM-side."""

from tallyloom.functions.dates import close_period_end, period_days, utc_day, utc_hour
from tallyloom.functions.text import (blank_text, record_line, split_on_spaces,
                                      parse_record_line)

__all__ = ["close_period_end", "period_days", "utc_day", "utc_hour", "blank_text",
           "record_line", "split_on_spaces", "parse_record_line"]
