import pytest

from cabstand.quality import queries, sql
from tests.helpers import assert_matches_sql, get_physical_plan

CASES = {
    queries.quality_report: sql.QUALITY_REPORT,
    queries.schema_checks: sql.SCHEMA_FINDINGS,
    queries.raw_file_quality: sql.FILE_CHECK_RESULTS,
    queries.unique_violations: sql.DUPLICATE_KEYS,
    queries.null_key_violations: sql.FACTS_WITH_NULL_KEYS,
    queries.orphan_facts: sql.ORPHAN_FACTS,
    queries.domain_violations: sql.DOMAIN_VIOLATIONS,
    queries.duplicate_trips: sql.DUPLICATE_TRIPS,
    queries.late_trips: sql.LATE_TRIPS,
    queries.amount_reconciliation: sql.AMOUNT_RECONCILIATION,
    queries.reversal_matching: sql.MATCHED_REFUNDS,
    queries.reissued_file_diff: sql.FILE_VERSION_DIFFERENCES,
    queries.column_profile: sql.COLUMN_PROFILE,
    queries.clean_trips: sql.CLEANING_SUMMARY,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, CASES[query], data_dir)


def test_duplicate_detection_uses_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.duplicate_trips(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), "Join" in plan) == (
        1,
        1,
        False,
    )
