"""Tests that each query matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from rollbook.queries import audits, comparisons, crawls, printouts, school_list, steps

SQL_BY_QUERY = {
    printouts.extract_school_records: printouts.SCHOOL_RECORDS_SQL,
    printouts.extraction_summary: printouts.EXTRACTION_SUMMARY_SQL,
    printouts.extract_reload_preview: printouts.RELOAD_PREVIEW_SQL,
    printouts.extract_with_custom_rules: printouts.CUSTOM_RULE_RECORDS_SQL,
    printouts.extract_repaired_records: printouts.REPAIRED_RECORDS_SQL,
    printouts.rejected_records: printouts.REJECTED_RECORDS_SQL,
    printouts.concat_document_text: printouts.DOCUMENT_TEXT_SQL,
    printouts.clean_lines: printouts.CLEAN_LINES_SQL,
    printouts.classify_lines: printouts.CLASSIFIED_LINES_SQL,
    printouts.segment_record_lines: printouts.RECORD_LINES_SQL,
    audits.document_stage_counts: audits.STAGE_COUNTS_SQL,
    audits.page_delivery_audit: audits.PAGE_DELIVERY_SQL,
    audits.banner_count_check: audits.BANNER_COUNT_SQL,
    audits.overwritten_fields: audits.OVERWRITTEN_FIELDS_SQL,
    audits.record_page_spans: audits.RECORD_PAGE_SPANS_SQL,
    audits.dropped_line_audit: audits.DROPPED_LINES_SQL,
    audits.noise_rule_candidates: audits.NOISE_CANDIDATES_SQL,
    audits.unknown_line_shapes: audits.UNKNOWN_SHAPES_SQL,
    audits.rule_change_impact: audits.RULE_CHANGES_SQL,
    audits.approx_line_length_quantiles: audits.LINE_LENGTH_QUANTILES_SQL,
    school_list.grade_12_schools: school_list.GRADE_12_SQL,
    school_list.level_2_schools: school_list.LEVEL_2_SQL,
    school_list.rating_counts: school_list.RATING_COUNTS_SQL,
    school_list.top_grade_ranges_by_region: school_list.TOP_GRADE_RANGES_SQL,
    school_list.field_completeness: school_list.FIELD_COMPLETENESS_SQL,
    school_list.export_quoted_csv: school_list.QUOTED_CSV_LINES_SQL,
    school_list.validate_school_list: school_list.LIST_PROBLEMS_SQL,
    school_list.schools_by_place: school_list.SCHOOLS_BY_PLACE_SQL,
    school_list.grade_coverage: school_list.GRADE_COVERAGE_SQL,
    school_list.shared_addresses: school_list.SHARED_ADDRESSES_SQL,
    comparisons.reconcile_with_list: comparisons.RECONCILIATION_SQL,
    comparisons.field_defect_report: comparisons.FIELD_DEFECTS_SQL,
    crawls.export_minimal_csv: crawls.MINIMAL_CSV_LINES_SQL,
    crawls.school_history: crawls.SCHOOL_HISTORY_SQL,
    crawls.edition_changes: crawls.EDITION_CHANGES_SQL,
    crawls.rating_transitions: crawls.RATING_TRANSITIONS_SQL,
    crawls.network_rating_profile: crawls.NETWORK_RATINGS_SQL,
    steps.split_lines: steps.RAW_LINES_SQL,
    steps.strip_whitespace: steps.STRIPPED_LINES_SQL,
    steps.drop_blank_lines: steps.WITHOUT_BLANKS_SQL,
    steps.drop_boilerplate_lines: steps.WITHOUT_BOILERPLATE_SQL,
    steps.drop_page_numbers: steps.WITHOUT_PAGE_NUMBERS_SQL,
    steps.drop_prefixed_lines: steps.WITHOUT_PRINT_DATES_SQL,
    steps.drop_result_banners: steps.WITHOUT_BANNERS_SQL,
    steps.match_patterns: steps.PATTERN_MATCHES_SQL,
    steps.is_upper: steps.UPPERCASE_LINES_SQL,
    steps.strip_label: steps.LABELLED_VALUES_SQL,
    steps.flag_record_starts: steps.RECORD_STARTS_SQL,
    steps.route_line_fields: steps.LINE_FIELDS_SQL,
    steps.assemble_records: steps.RAW_RECORDS_SQL,
    steps.fill_field_defaults: steps.FILLED_RECORDS_SQL,
    steps.keep_complete_records: steps.COMPLETE_RECORDS_SQL,
    steps.order_columns: steps.ORDERED_LIST_SQL,
    steps.head_records: steps.FIRST_RECORDS_SQL,
    steps.filter_grade_contains: steps.GRADE_12_RECORDS_SQL,
    steps.filter_rating_contains: steps.LEVEL_2_RECORDS_SQL,
    steps.count_records: steps.RECORD_COUNT_SQL,
    steps.count_non_empty: steps.FILLED_COUNTS_SQL,
    steps.value_counts: steps.EXTRACTED_RATINGS_SQL,
    steps.top_k_values: steps.TOP_EXTRACTED_GRADES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data, query):
    data.assert_query_matches(spark, query, SQL_BY_QUERY[query])


def test_reference_sql_results_are_non_empty(sample, awkward):
    for query, statement in SQL_BY_QUERY.items():
        assert (
            sample.sql(statement).num_rows and awkward.sql(statement).num_rows
        ), query.__name__
