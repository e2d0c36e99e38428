"""Each data check fails on a planted defect and passes without it."""

from __future__ import annotations

import datetime as dt
from tessera.plans import feed_jobs, warehouse_jobs
from tessera.plans.refresh import QUARANTINE_DDL
from tessera.plans.warehouse import open_warehouse


def _facts(spark):
    ddl = "p long, c long, d int, tx string, month date"
    return spark.createDataFrame([(1, 1, 20170301, "a", dt.date(2017, 3, 1)), (2, 1, 20170301, "a", dt.date(2017, 3, 1)),
                                  (1, None, 20170302, "b", dt.date(2017, 3, 1)), (3, 2, 20170401, None, dt.date(2017, 4, 1))],
                                 ddl)


def test_refused_and_rejected_lines_are_kept_with_their_reasons(spark, data_root):
    folder = f"{data_root}/odd"
    reported = warehouse_jobs.check_row_contract(spark, folder).collect()
    typed = feed_jobs.cast_staged_columns(spark, folder).count()
    w = open_warehouse(spark, folder)
    kept = spark.read.parquet(w.wh.path(warehouse_jobs.REFUSED_LINES))
    assert sorted(map(tuple, kept.select("source_system", "id", "reasons").collect())) == sorted(map(tuple, reported)) != []
    assert {"revenue", "product_name"} <= set(kept.columns)
    rejected = w.wh.read_lines("quarantine", QUARANTINE_DDL)
    assert typed + rejected.count() == w.staged().count() and rejected.filter("size(reasons) = 0").count() == 0
