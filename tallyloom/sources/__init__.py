"""Readers and writers: given tables, JDBC or exported sources, archive folders."""

from tallyloom.sources.feeds import RAW_STATUS_DDL, normalize_raw_statuses, sentences_from_text
from tallyloom.sources.tables import (RcfileUnavailable, ensure_database, read_table,
                                      write_table)

__all__ = ["RAW_STATUS_DDL", "normalize_raw_statuses", "sentences_from_text",
           
           "RcfileUnavailable", "ensure_database", "read_table",
           "write_table"]
