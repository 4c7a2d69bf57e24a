"""Writers: daily tables, text layouts and reports, always replacing the target.

Every writer uses Spark's file commit protocol: task output stays hidden
under a temporary folder until the job commits, and ``_SUCCESS`` marks a
complete result.  A run that stops part way leaves nothing that looks
complete, and the next run in ``overwrite`` mode replaces the whole folder.
"""

from pluvia.sinks.writers import (
    daily_tsv_lines,
    read_daily_parquet,
    write_daily,
    write_daily_parquet,
    write_daily_tsv,
    write_quarantine,
    write_report,
    write_table,
    write_text_lines,
    write_word_counts,
)

__all__ = [
    "daily_tsv_lines",
    "read_daily_parquet",
    "write_daily",
    "write_daily_parquet",
    "write_daily_tsv",
    "write_quarantine",
    "write_report",
    "write_table",
    "write_text_lines",
    "write_word_counts",
]
