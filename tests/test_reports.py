"""Test that reports without a reference SQL query handle empty input tables."""

from skyetl import crosscheck
from skyetl.reports import REPORTS
from tests.support.reports import parametrize_results

REPORTS_WITH_SQL = [
    report for name, report in REPORTS.items() if crosscheck.has_statement(name)
]
REPORTS_WITHOUT_SQL = [
    report for report in REPORTS.values() if report not in REPORTS_WITH_SQL
]

# These reports contain table or run metadata, so they return rows even when the input tables are empty.
NEVER_EMPTY_REPORTS = ("data_catalog", "platform_run_metrics")


@parametrize_results(REPORTS_WITHOUT_SQL, "empty")
def test_report_handles_empty_tables(result):
    assert bool(result.table.num_rows) == (result.name in NEVER_EMPTY_REPORTS)
