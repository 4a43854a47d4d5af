"""The figures of one scan per table equal those of the single reports."""

from retentionkit.plans import reports
from tests.conftest import data_folder


def test_figures_equal_the_single_reports(spark):
    for size in ("sf0.01", "odd"):
        folder = data_folder(size)
        audit = {(r["check"], r["item"], r["metric"]): r["value"] for r in reports.sanity_audit(spark, folder).collect()}
        for r in reports.row_count_reconciliation(spark, folder).collect():
            assert audit["row_counts", r["table_name"], "rows"] == str(r["rows"])
        for check, report in (("date_coverage", reports.date_coverage), ("rule_violations", reports.rule_violations)):
            for metric, value in report(spark, folder).first().asDict().items():
                assert audit[check, "all", metric] == (None if value is None else str(value))
        for r in reports.numeric_ranges(spark, folder).collect():
            for metric in ("min_value", "max_value"):
                assert audit["numeric_ranges", r["metric"], metric] == str(r[metric])
