"""Structured Streaming jobs over landing folders of line files, and the
persistent latest-row table they publish into."""

from recordflow.streaming.jobs import (
    band_max_table,
    current_employee_table,
    current_rows,
    gender_count_table,
    landed_lines,
    read_appended,
    salary_alerts,
    stream_current_employees,
    stream_distinct_tagged,
    stream_gender_counts,
    stream_max_per_band,
    stream_record_quarantine,
    stream_salary_alerts,
    stream_staff_enrichment,
    stream_term_count,
    stream_validity_counts,
    stream_word_counts,
    validity_table,
    word_count_table,
)
from recordflow.streaming.upsert import LatestRowTable

__all__ = [
    "LatestRowTable",
    "band_max_table",
    "current_employee_table",
    "current_rows",
    "gender_count_table",
    "landed_lines",
    "read_appended",
    "salary_alerts",
    "stream_current_employees",
    "stream_distinct_tagged",
    "stream_gender_counts",
    "stream_max_per_band",
    "stream_record_quarantine",
    "stream_salary_alerts",
    "stream_staff_enrichment",
    "stream_term_count",
    "stream_validity_counts",
    "stream_word_counts",
    "validity_table",
    "word_count_table",
]
