"""The warehouse refresh: stage, type, load the core, publish the mart, mark, load by load.

Loads run in batch-id order. A load that is already processed is a replay: its steps are logged
with 0 affected rows and nothing is written. A load that stopped midway is simply run again:
every step rewrites all of its own outputs for that load, and the load is marked processed as
its last step. A load older than a processed one is refused, because later loads build on the
state it would change; ``again_from`` applies it and all later ones anew. Readers keep the old
state until all of them are done. If such a replacement stops midway, the next refresh goes on
with it. Each step appends one row per load to the audit log with its row count, duration and
outcome; a failing step is logged and stops the run.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.casting import TYPED_COLUMNS, rejected_lines, typed_lines, with_cast_reasons
from tessera.operators.lookups import semi_join_known_keys
from tessera.operators.staging import STAGED_COLUMNS, first_deliveries, stage_new_rows
from tessera.plans import core, mart
from tessera.plans.layout import CORRECTIONS, LoadContext, Warehouse, observed
from tessera.plans.tables import STAGED_DDL
from tessera.schema import FEEDS, RETAIL_LOADS
from tessera.session import without_broadcasts
from tessera.sources.csv import csv_feed_scan, text_schema
from tessera.sources.tables import read_feed

_TYPED_TYPES = {"batch_id": "int", "event_dt": "date", "quantity": "int", "revenue": "decimal(18,2)",
                "regular_price": "decimal(18,2)", "cost": "decimal(18,2)", "profit": "decimal(18,2)"}
TYPED_DDL = ", ".join(f"{c} {_TYPED_TYPES.get(c, 'string')}" for c in TYPED_COLUMNS)
QUARANTINE_DDL = STAGED_DDL + ", reasons array<string>"

STEPS = [
    "stage_feeds",
    "core_payment_methods", "core_promotions", "core_categories", "core_products", "core_cities",
    "core_addresses", "core_employees", "core_stores", "core_customers", "core_sales",
    "mart_payment_methods", "mart_promotions", "mart_products", "mart_stores", "mart_employees",
    "mart_customers", "mart_sales",
    "mark_processed",
]

# A delivery: given a load id, the raw rows of each feed ('card', 'cash') in that load.
Deliveries = Callable[[int], dict[str, DataFrame]]


def parquet_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Deliveries read from the feed tables, one load at a time (the batch filter is pushed down)."""
    def load(batch: int) -> dict[str, DataFrame]:
        return {feed: read_feed(spark, data_dir, feed).filter(F.col("batch_id") == batch) for feed in FEEDS}
    return load


def csv_deliveries(spark: SparkSession, folders: dict[str, dict[int, str]]) -> Deliveries:
    """Deliveries read from CSV files, given each feed's folder per load; a feed without one delivers no lines."""
    def load(batch: int) -> dict[str, DataFrame]:
        return {feed: csv_feed_scan(spark, {batch: folders[feed][batch]}, feed) if batch in folders[feed]
                else spark.createDataFrame([], text_schema(columns).add("batch_id", "int"))
                for feed, (_, _, columns) in FEEDS.items()}
    return load


class StepFailed(RuntimeError):
    """A refresh step failed; the step and load are in the audit log."""


class _Run:
    """Runs the steps of one refresh and collects their audit rows."""

    def __init__(self, wh: Warehouse, on_step: Callable[[int, str], None] | None, pool: ThreadPoolExecutor):
        self.wh = wh
        self.on_step = on_step
        self.pool = pool
        self.run_id = uuid.uuid4().hex
        self.rows: list[tuple] = []

    def _record(self, batch: int, name: str, affected: int, message: str, t0: float, rejected: int,
                detail: str | None) -> None:
        self.rows.append((batch, name, int(affected), message,
                          _dt.datetime.now(_dt.timezone.utc),
                          int((time.monotonic() - t0) * 1000), int(rejected), detail, self.run_id))

    def _attempt(self, batch: int, name: str, fn: Callable[[], tuple]) -> Exception | None:
        t0 = time.monotonic()
        # Jobs of a step carry its name, so monitoring shows which step and load they serve.
        self.wh.spark.sparkContext.setJobGroup(f"load-{batch}-{name}", f"load {batch}: {name}")
        try:
            if self.on_step is not None:
                self.on_step(batch, name)
            affected, rejected, *detail = fn()
        except Exception as exc:
            self._record(batch, name, 0, f"failed: {type(exc).__name__}: {str(exc)[:500]}", t0, 0, None)
            return exc
        self._record(batch, name, affected, "success", t0, rejected, detail[0] if detail else None)
        return None

    def wave(self, batch: int, steps: list[tuple[str, Callable[[], tuple]]]) -> None:
        """Runs independent steps concurrently (each submits its own Spark jobs); stops on a failure."""
        if len(steps) == 1:
            failures = [(steps[0][0], self._attempt(batch, *steps[0]))]
        else:
            futures = [(name, self.pool.submit(self._attempt, batch, name, fn)) for name, fn in steps]
            failures = [(name, f.result()) for name, f in futures]
        for name, exc in failures:
            if exc is not None:
                self.flush()
                raise StepFailed(f"load {batch}, step {name}") from exc

    def flush(self) -> None:
        self.wh.append_log(self.rows)
        self.rows = []


def stage_feeds(wh: Warehouse, batch: int, delivered: dict[str, DataFrame]) -> tuple[int, int, dict]:
    """Stages the load's new line ids of both feeds; returns (staged, refused, staged per feed).

    Counts are observed while the staged lines are written, so no extra pass reads them back.
    """
    earlier_ids = wh.staged_ids(batch)
    staged = None
    refusals = []
    refused_rows = F.sum(F.when(F.col("id").isNull() | (F.trim("id") == ""), 1).otherwise(0)).alias("refused")
    for feed, rows in delivered.items():
        seen = Observation()
        refusals.append((seen, rows))
        fresh = stage_new_rows(rows.observe(seen, refused_rows), feed, earlier_ids)
        staged = fresh if staged is None else staged.unionByName(fresh)
    per_feed = [F.sum(F.when(F.col("source_system") == system, 1).otherwise(0)).alias(system)
                for system, _, _ in FEEDS.values()]
    counts = wh.write_lines("staging", batch, staged.select(*STAGED_COLUMNS), F.count(F.lit(1)).alias("rows"),
                            *per_feed)
    n_refused = 0
    for seen, rows in refusals:
        got = observed(seen)
        # No metrics arrive when the delivery was empty or pruned away: count it directly.
        n_refused += int((got if got is not None else rows.agg(refused_rows).first().asDict())["refused"] or 0)
    wh.add_staged_ids(batch)
    return int(counts["rows"]), n_refused, {k: int(v or 0) for k, v in counts.items() if k != "rows"}


def find_corrections(wh: Warehouse, batch: int, delivered: dict[str, DataFrame]) -> DataFrame | None:
    """Lines of earlier loads that come again with other values; None if there are no earlier loads.

    Stores the repeated deliveries (``redelivered``), and which of them change a line or bring the
    first usable values of one (``corrections``); returns all repeated ones, with their cast reasons.
    Only these few are compared: their ids are sent to the history, which is not shuffled."""
    staged, typed = wh.staged_ids(batch), wh.read_lines("typed", TYPED_DDL)
    if staged is None or typed is None:
        return None
    keys = ["source_system", "id"]
    offered = reduce(DataFrame.unionByName, [first_deliveries(rows, feed) for feed, rows in delivered.items()])
    wh.write_lines("redelivered", batch, semi_join_known_keys(offered, staged, keys))
    again = with_cast_reasons(wh.read_lines("redelivered", STAGED_DDL, [batch]))
    known = wh.without_corrected(typed.filter(F.col("batch_id") < batch), "id").join(again.select(*keys), keys, "left_semi")
    values = [c for c in TYPED_COLUMNS if c not in (*keys, "batch_id")]
    old = known.select(*keys, F.struct(*values).alias("_old"), F.col("batch_id").alias("_since"))
    earlier = wh.read_lines("corrections", CORRECTIONS)
    if earlier is not None:
        old = old.join(earlier.withColumnRenamed("batch_id", "_since"), [*keys, "_since"], "left")
    else:
        old = old.withColumns({"first_batch_id": F.lit(None).cast("int"), "corrections": F.lit(None).cast("int")})
    changed = typed_lines(again).join(old, keys, "left").filter(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old")))
    wh.write_lines("corrections", batch, changed.select(
        *keys, F.coalesce("first_batch_id", "_since", F.lit(batch)).alias("first_batch_id"),
        F.when(F.col("_old").isNull(), 0).otherwise(F.coalesce("corrections", F.lit(0)) + 1).alias("corrections")))
    return again


def type_lines(wh: Warehouse, batch: int, again: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Types the load's staged lines and quarantines the ones that cannot be cast; returns (typed, rejected).

    Of lines delivered ``again``, the corrected ones are added."""
    checked = with_cast_reasons(wh.read_lines("staging", STAGED_DDL, [batch]))
    typed, rejects = typed_lines(checked), rejected_lines(checked)
    if again is not None:
        changed = wh.read_lines("corrections", CORRECTIONS, [batch])
        typed = typed.unionByName(semi_join_known_keys(typed_lines(again), changed, ["source_system", "id"]))
        rejects = rejects.unionByName(rejected_lines(again))
    wh.write_lines("typed", batch, typed)
    rejected = wh.write_lines("quarantine", batch, rejects)
    return wh.read_lines("typed", TYPED_DDL, [batch]), int(rejected["rows"])


# Steps after staging, in waves: a step only reads tables written by earlier waves (or by
# staging, which also builds the city crosswalk), so the steps of one wave run concurrently.
WAVES = [
    ["core_payment_methods", "core_promotions", "core_categories", "core_cities"],
    ["core_products", "core_addresses", "mart_payment_methods", "mart_promotions"],
    ["core_employees", "core_stores", "core_customers", "mart_products"],
    ["core_sales", "mart_stores", "mart_employees", "mart_customers"],
    ["mart_sales"],
]


def _loader(ctx: LoadContext, name: str) -> Callable[[], tuple]:
    module = core if name.startswith("core_") else mart
    loader = getattr(module, name)

    def run():
        out = loader(ctx)
        return (sum(out), 0, f"inserted={out[0]},updated={out[1]}") if isinstance(out, tuple) else (out, 0)
    return run


def warehouse_refresh(spark: SparkSession, root: str, deliveries: Deliveries,
                      loads: list[tuple[int, _dt.date]] = RETAIL_LOADS,
                      on_step: Callable[[int, str], None] | None = None, again_from: int | None = None,
                      keep_keys: bool = True, corrections: bool = False) -> Warehouse:
    """Refreshes the warehouse at ``root`` for each (load id, load date), in load order.

    Loads from ``again_from`` on are applied anew; ``loads`` must then hold every processed one of them.
    Their members keep the surrogate keys they had, unless ``keep_keys`` is off: then keys are those of
    a warehouse that only saw the new deliveries.

    A line that comes again in a later load is ignored, or with ``corrections`` replaces the earlier one
    if its values differ. A warehouse is refreshed either way from its first load on."""
    with without_broadcasts(spark), ThreadPoolExecutor(max_workers=max(len(w) for w in WAVES)) as pool:
        return _refresh(spark, Warehouse(spark, root), deliveries, loads, _Run(Warehouse(spark, root), on_step, pool), again_from, keep_keys,
                        corrections)


def _refresh(spark: SparkSession, wh: Warehouse, deliveries: Deliveries, loads: list[tuple[int, _dt.date]],
             run: _Run, again_from: int | None, keep_keys: bool, corrections: bool) -> Warehouse:
    if again_from is None:
        again_from = wh.open_replacement()
    # Loads that are to be applied anew before readers see any of them.
    withdrawn = {b for b in wh.processed_loads() if again_from is not None and b >= again_from}
    if missing := withdrawn - {b for b, _ in loads}:
        raise ValueError(f"loads {sorted(missing)} build on load {again_from} and must be applied again with it")
    replaced = Warehouse(spark, wh.root) if withdrawn and keep_keys else None
    if withdrawn:
        wh.start_replacement(again_from)
    done = set(wh.processed_loads())
    for batch, load_date in sorted(loads):
        if batch not in done and done and batch < max(done):
            raise ValueError(f"load {batch} is older than the processed load {max(done)}")
        if batch in done:
            for name in STEPS:
                run.wave(batch, [(name, lambda: (0, 0))])
            run.flush()
            continue
        # The state a load builds on is the latest processed load before it, whether or not
        # that load is part of this run.
        earlier = [b for b in done if b < batch]
        ctx = LoadContext(wh, batch, load_date, max(earlier) if earlier else None, replaced=replaced)

        staged_rows = []

        def staging():
            delivered = deliveries(batch)
            staged, n_refused, per_feed = stage_feeds(wh, batch, delivered)
            staged_rows.append(staged)
            again = find_corrections(wh, batch, delivered) if corrections else None
            ctx.typed, n_rejected = type_lines(wh, batch, again)
            core.build_city_crosswalk(ctx)
            detail = ",".join(f"{k}={v}" for k, v in sorted(per_feed.items()))
            if again is not None:
                changed = F.col("corrections") > 0
                counts = wh.read_lines("corrections", CORRECTIONS, [batch]).agg(F.count(F.when(changed, 1)), F.count(F.when(~changed, 1))).first()
                detail += f",corrected={counts[0]},completed={counts[1]}"
            return staged, n_refused + n_rejected, f"{detail},refused={n_refused},rejected={n_rejected}"

        def mark():
            wh.finish_load(batch, load_date, ctx.held)
            if withdrawn <= set(wh.processed_loads()):
                wh.publish_state()
            return staged_rows[0], 0, f"replaces load {batch}" if batch in withdrawn else None

        run.wave(batch, [("stage_feeds", staging)])
        for wave in WAVES:
            run.wave(batch, [(name, _loader(ctx, name)) for name in wave])
        run.wave(batch, [("mark_processed", mark)])
        run.flush()
        done.add(batch)
    return wh


def final_load(wh: Warehouse) -> int:
    """The last processed load, whose snapshots are the warehouse's current state."""
    done = wh.processed_loads()
    if not done:
        raise RuntimeError(f"no processed load in {wh.root}")
    return max(done)
