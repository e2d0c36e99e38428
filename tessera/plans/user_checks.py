"""Data checks that users register.

A check is a name, a description and a rule: a SELECT that returns the failing rows, in which
warehouse tables stand in braces, as in ``SELECT * FROM {core_sales} WHERE sale_revenue < 0``.
Checks are kept in a table of the warehouse, and every run appends its verdicts to another.
"""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.layout import Warehouse
from tessera.plans.tables import schema_of
from tessera.session import read_parquet_or_none

CHECKS = "test_name string, test_description string, rule string"
REGISTERED = f"{CHECKS}, registered_at timestamp"
VERDICTS = "test_name string, test_description string, test_passed boolean, failures bigint, error string"
# Characters of an error message that are kept.
MESSAGE = 500


def register_checks(wh: Warehouse, checks: list[tuple[str, str, str]]) -> None:
    """Adds checks (name, description, rule). One with a name already registered replaces the earlier one."""
    rows = wh.spark.createDataFrame(checks, CHECKS).withColumn("registered_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(wh.path("control", "user_checks"))


def registered_checks(wh: Warehouse) -> DataFrame:
    """The checks in force: the latest registration of each name."""
    stored = read_parquet_or_none(wh.spark, wh.path("control", "user_checks"), schema_of(REGISTERED))
    if stored is None:
        return wh.spark.createDataFrame([], CHECKS)
    latest = F.max_by(F.struct("test_description", "rule"), F.struct("registered_at", "rule"))
    return stored.groupBy("test_name").agg(latest.alias("_latest")).select("test_name", "_latest.*")


def run_checks(wh: Warehouse, table: Callable[[str], DataFrame]) -> DataFrame:
    """Runs every registered check over the tables that ``table`` gives by name, and records the verdicts.

    A check that cannot run fails with its reason in ``error``; the others still run."""
    verdicts = []
    for check in registered_checks(wh).orderBy("test_name").collect():
        failures = error = None
        try:
            used = {name for _, name, _, _ in Formatter().parse(check.rule) if name}
            rows = wh.spark.sql(check.rule, **{name: table(name) for name in used})
            failures = rows.count()
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"[:MESSAGE]
        verdicts.append((check.test_name, check.test_description, failures == 0, failures, error))
    results = wh.spark.createDataFrame(verdicts, VERDICTS).withColumn("test_time", F.lit(_now(wh)))
    results.coalesce(1).write.mode("append").parquet(wh.path("control", "user_check_results"))
    return results


def _now(wh: Warehouse):
    return wh.spark.sql("SELECT current_timestamp()").first()[0]
