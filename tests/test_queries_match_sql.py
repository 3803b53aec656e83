"""Every query with an exact answer returns the same rows as its DuckDB statement,
on a sample table set and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from recordflow.plans import employees, feeds, landing, payroll, probes, records, staff, text_files, words
from tests.oracle import assert_same_rows

CASES = {
    "word_count_job": (words.word_count_job, words.WORD_COUNT_SQL),
    "comma_term_count_job": (words.comma_term_count_job, words.COMMA_TERM_COUNT_SQL),
    "word_count_per_file": (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "word_count_by_arrival_day": (words.word_count_by_arrival_day, words.WORD_COUNT_BY_ARRIVAL_DAY_SQL),
    "term_count_per_file": (words.term_count_per_file, words.TERM_COUNT_PER_FILE_SQL),
    "comma_token_counts": (words.comma_token_counts, words.COMMA_TOKEN_COUNTS_SQL),
    "validate_records": (records.validate_records, records.VALIDATE_RECORDS_SQL),
    "good_bad_count_job": (records.good_bad_count_job, records.GOOD_BAD_COUNT_SQL),
    "good_bad_append_job": (records.good_bad_append_job, records.GOOD_BAD_APPEND_SQL),
    "validity_counts_per_file": (records.validity_counts_per_file, records.VALIDITY_COUNTS_PER_FILE_SQL),
    "record_quarantine_split": (records.record_quarantine_split, records.RECORD_QUARANTINE_SQL),
    "drop_malformed_employees": (employees.drop_malformed_employees, employees.DROP_MALFORMED_EMPLOYEES_SQL),
    "project_name_salary": (employees.project_name_salary, employees.PROJECT_NAME_SALARY_SQL),
    "latest_salary_per_name": (employees.latest_salary_per_name, employees.LATEST_SALARY_PER_NAME_SQL),
    "highest_salary_job": (employees.highest_salary_job, employees.HIGHEST_SALARY_SQL),
    "highest_female_salary": (employees.highest_female_salary, employees.HIGHEST_FEMALE_SALARY_SQL),
    "lowest_female_salary_job": (employees.lowest_female_salary_job, employees.LOWEST_FEMALE_SALARY_SQL),
    "female_male_count_job": (employees.female_male_count_job, employees.FEMALE_MALE_COUNT_SQL),
    "gender_counts_per_band": (employees.gender_counts_per_band, employees.GENDER_COUNTS_PER_BAND_SQL),
    "banded_max_salary_job": (employees.banded_max_salary_job, employees.BANDED_MAX_SALARY_SQL),
    "top_earner_per_band_gender": (employees.top_earner_per_band_gender, employees.TOP_EARNER_PER_BAND_GENDER_SQL),
    "age_sorted_employees": (employees.age_sorted_employees, employees.AGE_SORTED_EMPLOYEES_SQL),
    "employee_band_write": (employees.employee_band_write, employees.EMPLOYEE_BAND_WRITE_SQL),
    "latest_salary_text_export": (employees.latest_salary_text_export, employees.LATEST_SALARY_TEXT_EXPORT_SQL),
    "employee_current_upsert": (employees.employee_current_upsert, employees.EMPLOYEE_CURRENT_SQL),
    "employee_line_duplicates": (employees.employee_line_duplicates, employees.EMPLOYEE_LINE_DUPLICATES_SQL),
    "employee_parse_report_per_file": (employees.employee_parse_report_per_file, employees.EMPLOYEE_PARSE_REPORT_SQL),
    "resent_files": (employees.resent_employee_files, employees.RESENT_FILES_SQL),
    "append_batch_label_job": (employees.append_batch_label_job, employees.APPEND_BATCH_LABEL_SQL),
    "line_offsets_job": (text_files.line_offsets_job, text_files.LINE_OFFSETS_SQL),
    "n_line_records": (text_files.n_line_record_job, text_files.N_LINE_RECORDS_SQL),
    "skip_long_lines": (text_files.skip_long_line_job, text_files.SKIP_LONG_LINES_SQL),
    "text_file_profile": (text_files.text_file_profile, text_files.TEXT_FILE_PROFILE_SQL),
    "load_department_lookup": (staff.department_lookup, staff.LOAD_DEPARTMENT_LOOKUP_SQL),
    "department_lookup_conflicts": (staff.department_lookup_conflicts, staff.DEPARTMENT_LOOKUP_CONFLICTS_SQL),
    "staff_department_join_job": (staff.staff_department_join_job, staff.STAFF_DEPARTMENT_JOIN_SQL),
    "staff_join_counters": (staff.staff_join_counters, staff.STAFF_JOIN_COUNTERS_SQL),
    "staff_by_department_write": (staff.staff_by_department_write, staff.STAFF_BY_DEPARTMENT_WRITE_SQL),
    "staff_unmatched_departments": (staff.staff_unmatched_departments, staff.STAFF_UNMATCHED_DEPARTMENTS_SQL),
    "department_headcount": (staff.department_headcount, staff.DEPARTMENT_HEADCOUNT_SQL),
    "staff_parse_report_per_file": (staff.staff_parse_report_per_file, staff.STAFF_PARSE_REPORT_SQL),
    "load_name_lookup": (probes.name_lookup, probes.LOAD_NAME_LOOKUP_SQL),
    "parse_probes_with_sidecar": (probes.parse_probes_with_sidecar, probes.PARSE_PROBES_SQL),
    "allowlist_probe_filter_job": (probes.allowlist_probe_filter_job, probes.ALLOWLIST_PROBE_FILTER_SQL),
    "allowlist_hits_per_name": (probes.allowlist_hits_per_name, probes.ALLOWLIST_HITS_PER_NAME_SQL),
    "sidecar_pair_match_job": (probes.sidecar_pair_match_job, probes.SIDECAR_PAIR_MATCH_SQL),
    "pair_value_mismatches": (probes.pair_value_mismatches, probes.PAIR_VALUE_MISMATCHES_SQL),
    "late_employee_files": (feeds.late_employee_files, feeds.LATE_EMPLOYEE_FILES_SQL),
    "feed_delivery_calendar": (feeds.feed_delivery_calendar, feeds.FEED_DELIVERY_CALENDAR_SQL),
    "text_file_keywords": (words.text_file_keywords, words.TEXT_FILE_KEYWORDS_SQL),
    "employee_salary_history": (payroll.employee_salary_history, payroll.EMPLOYEE_SALARY_HISTORY_SQL),
    "payroll_staff_reconciliation": (payroll.payroll_staff_reconciliation, payroll.PAYROLL_STAFF_RECONCILIATION_SQL),
    "monthly_department_payroll": (payroll.monthly_department_payroll, payroll.MONTHLY_DEPARTMENT_PAYROLL_SQL),
    "staff_identities": (staff.staff_identities, staff.STAFF_IDENTITIES_SQL),
    "typed_staff_load": (staff.typed_staff_load, staff.TYPED_STAFF_LOAD_SQL),
    "daily_landing_files": (landing.daily_landing_files, landing.DAILY_LANDING_FILES_SQL),
    "feed_column_profile": (landing.feed_column_profile, landing.FEED_COLUMN_PROFILE_SQL),
    "payroll_restatements": (payroll.payroll_restatements, payroll.PAYROLL_RESTATEMENTS_SQL),
    "word_collocations": (words.word_collocations, words.WORD_COLLOCATIONS_SQL),
    "record_line_duplicates": (feeds.record_line_duplicates, feeds.RECORD_LINE_DUPLICATES_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, table_set):
    query, sql = CASES[name]
    data_dir = f"{data_root}/{table_set}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)
