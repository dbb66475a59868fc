"""Litmus runs whose outcome is kept, whether they pass or fail."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerline.operators.checks import Check, ObservedSuite, SuiteResult, run_suite
from ledgerline.plans.dataset import Dataset

_log = logging.getLogger(__name__)

REPORT = "litmus_report"
TOTALS = "litmus_totals"


def _keep(ds: Dataset, result: SuiteResult) -> DataFrame:
    """Save every check and the totals, then fail if a check failed."""
    totals = ds.spark.createDataFrame([(result.passed, result.failed)], "passed bigint, failed bigint")
    ds.replace_many({REPORT: result.report, TOTALS: totals})
    _log.info("litmus checks: %d passed, %d failed", result.passed, result.failed)
    if not result.ok:
        failed = [r.check_name for r in result.report.where("NOT passed").collect()]  # one row per check
        raise AssertionError(f"{result.failed} of {result.passed + result.failed} litmus checks failed: {failed}")
    return ds.read(REPORT)


def verify(ds: Dataset, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run a suite over ``rows`` and save its report and totals in the dataset;
    only then does a failed check fail the run."""
    return _keep(ds, run_suite(ds.spark, rows, checks))


def rebuild_if_sound(ds: Dataset, table: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Replace ``table`` with ``rows`` only if all checks pass. They are counted
    while the rows are written, so nothing is read twice. A failed check leaves
    the old table in place and fails the run once its report is saved."""
    suite = ObservedSuite(checks)
    ds.replace_if(table, rows, suite.watch, lambda: suite.result(ds.spark).ok)
    return _keep(ds, suite.result(ds.spark))
