"""Row-count expectations ("litmus" checks) over a table.

A positive check passes when at least one row meets its condition, a
negative check when none does. All checks of a suite are counted in one
aggregation pass over the table. A check that cannot be evaluated is reported
failed, never passed, and the others still count: if the pass fails, each
check is counted on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Check:
    name: str
    condition: str  # Spark SQL boolean expression over the table's columns
    positive: bool = True

    @property
    def kind(self) -> str:
        return "positive" if self.positive else "negative"


# The litmus suite over the joined sales: two prefectures and both genders
# must occur, and no row may lack its order, customer or product id.
JOINED_SALES_LITMUS = (
    Check("prefecture_hokkaido", "prefecture = '北海道'"),
    Check("prefecture_aomori", "prefecture = '青森県'"),
    Check("gender_male", "gender = 'male'"),
    Check("gender_female", "gender = 'female'"),
    Check("order_id_null", "order_id IS NULL", positive=False),
    Check("customer_id_null", "customer_id IS NULL", positive=False),
    Check("product_id_null", "product_id IS NULL", positive=False),
)

REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("passed", BooleanType(), False),
    ]
)


def _counts(df: DataFrame, checks: list[Check]) -> list[int | None]:
    """Matching rows per check; None for a check that fails to run."""
    if not checks:
        return []
    try:
        return list(df.agg(*[F.count_if(F.expr(c.condition)) for c in checks]).first())
    except PySparkException:
        if len(checks) == 1:
            return [None]
        return [_counts(df, [c])[0] for c in checks]


def _report(counts: Sequence[int | None], checks: Sequence[Check]) -> list[tuple]:
    return [
        (c.name, c.kind, n, n is not None and (n > 0 if c.positive else n == 0))
        for c, n in zip(checks, counts, strict=True)
    ]


def count_checks(df: DataFrame, checks: tuple[Check, ...] | list[Check]) -> DataFrame:
    """Report: check_name, kind, row_count, passed (one row per check). Checks
    that cannot be evaluated have a NULL count and fail."""
    return df.sparkSession.createDataFrame(_report(_counts(df, list(checks)), checks), REPORT_SCHEMA)


@dataclass
class SuiteResult:
    report: DataFrame
    passed: int
    failed: int

    @property
    def ok(self) -> bool:
        return self.failed == 0


def _result(spark: SparkSession, rows: Sequence[tuple]) -> SuiteResult:
    passed = sum(1 for r in rows if r[-1])
    return SuiteResult(spark.createDataFrame(rows, REPORT_SCHEMA), passed, len(rows) - passed)


def run_suite(spark: SparkSession, df: DataFrame, checks: Sequence[Check]) -> SuiteResult:
    """Run a suite once (one pass over ``df``), keep the small report, and
    give pass/fail totals."""
    return _result(spark, [tuple(r) for r in count_checks(df, checks).collect()])  # one row per check


class ObservedSuite:
    """A suite that is counted while a table is written, so that its result
    needs no second reading.

    Pass the rows through :meth:`watch` after their last shuffle. There each
    task is counted once, also if executors are lost and tasks run again. All
    conditions must be valid for the table; one that fails stops the write."""

    def __init__(self, checks: Sequence[Check]) -> None:
        self.checks = list(checks)
        self._counts = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        counts = [F.count_if(F.expr(c.condition)).alias(f"check_{i}") for i, c in enumerate(self.checks)]
        return df.observe(self._counts, *counts)

    def result(self, spark: SparkSession) -> SuiteResult:
        """The totals, once the write is done."""
        counts = self._counts.get
        return _result(spark, _report([counts[f"check_{i}"] for i in range(len(self.checks))], self.checks))


def expect_counts(df: DataFrame, checks: Mapping[str, str], positive: bool) -> DataFrame:
    """check_name, row_count, passed for conditions that must (positive) or
    must not (negative) match rows."""
    suite = [Check(name, cond, positive) for name, cond in checks.items()]
    return count_checks(df, suite).select("check_name", "row_count", "passed")
