"""Where the warehouse keeps its tables, and how a load reads and writes them.

Dimensions are written as one snapshot per load that changes them: a load reads the previous
snapshot and writes the next, so no job overwrites its own input. Facts have one folder per
load with a folder per sale month in it. A retried load replaces its folders as a whole.

All folders carry a version. The state of the warehouse is one small list: each processed load
with its version and the snapshot that holds each table after it. Finishing a load writes a new
list, and readers use the newest. When processed loads are replaced, they are written under a new
version, and one new list switches to all of them at once. Until then readers see the old ones.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tessera.plans.tables import LOAD_LOG, STAGED_DDL, schema_of, table_ddl

from tessera.session import path_exists, read_parquet_or_none

STATE = "load int, version int, load_date date, marked_at timestamp, snapshots map<string,string>"
REPLACEMENT = "first_load int"
# Lines that a load changed, with the load that first brought them and how often they changed.
CORRECTIONS = "source_system string, id string, first_batch_id int, corrections int, batch_id int"


def observed(observation: Observation) -> dict | None:
    """The metrics an observation collected while its query ran, or None when none arrived
    (a write of no rows reports none)."""
    try:
        return observation.get
    except Exception:
        return None


class Warehouse:
    """Paths and table access of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loads: dict[int, Row] | None = None
        self._number = 0
        self._version: int | None = None
        self._ids_table: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # State ---------------------------------------------------------------------------------
    @property
    def loads(self) -> dict[int, Row]:
        """The finished loads, read once: version, date and snapshots by load."""
        if self._loads is None:
            df = read_parquet_or_none(self.spark, self.path("control", "state"), schema_of(STATE + ", number int"))
            rows = [] if df is None else df.collect()
            self._number = max((r.number for r in rows), default=0)
            self._loads = {r.load: r for r in rows if r.number == self._number}
        return self._loads

    @property
    def version(self) -> int:
        """The version under which this warehouse writes."""
        if self._version is None:
            self._version = max((r.version for r in self.loads.values()), default=1)
        return self._version

    def processed_loads(self) -> list[int]:
        return sorted(self.loads)

    def finish_load(self, load: int, load_date: _dt.date, snapshots: dict[str, str]) -> None:
        """Adds a load to this warehouse's state, for ``publish_state`` to show."""
        self.loads[load] = Row(load=load, version=self.version, load_date=load_date,
                               marked_at=_dt.datetime.now(_dt.timezone.utc), snapshots=snapshots)

    def publish_state(self) -> None:
        """Shows readers all finished loads. The list is a single file, so it appears as a whole or not at all."""
        columns = schema_of(STATE).fieldNames()
        rows = [tuple(self.loads[load][c] for c in columns) for load in self.processed_loads()]
        self._number += 1
        self.spark.createDataFrame(rows, STATE).coalesce(1).write.mode("overwrite").parquet(
            self.path("control", "state", f"number={self._number}"))

    def start_replacement(self, first_load: int) -> None:
        """Writes from now on under a new version, in which loads from ``first_load`` on are applied anew."""
        replacements = read_parquet_or_none(self.spark, self.path("control", "replacements"), schema_of(REPLACEMENT + ", version int"))
        last = None if replacements is None else replacements.agg(F.max("version")).first()[0]
        self._version = max(self.version, last or 0) + 1
        self.spark.createDataFrame([(first_load,)], REPLACEMENT).coalesce(1).write.parquet(
            self.path("control", "replacements", f"version={self._version}"))
        self._loads = {load: row for load, row in self.loads.items() if load < first_load}

    def open_replacement(self) -> int | None:
        """The first load of a replacement that was started and not finished."""
        replacements = read_parquet_or_none(self.spark, self.path("control", "replacements"), schema_of(REPLACEMENT + ", version int"))
        last = None if replacements is None else replacements.orderBy(F.desc("version")).first()
        return last.first_load if last is not None and last.version > self.version else None

    def _current(self) -> Column:
        """Rows of finished loads, and of others as far as they are written under this version."""
        finished = F.lit(False)
        for version in {r.version for r in self.loads.values()}:
            finished |= (F.col("version") == version) & F.col("batch_id").isin([b for b, r in self.loads.items() if r.version == version])
        return finished | ((F.col("version") == self.version) & ~F.col("batch_id").isin(list(self.loads)))

    # Dimension snapshots -------------------------------------------------------------------
    def snapshot_name(self, load: int) -> str:
        return f"version={self.version}/load={load}"

    def read_snapshot(self, table: str, load: int | None) -> DataFrame | None:
        """A table after the given load."""
        if load is None:
            return None
        held = self.loads[load].snapshots.get(table) if load in self.loads else None
        return read_parquet_or_none(self.spark, self.path(table, held or self.snapshot_name(load)), schema_of(table_ddl(table)))

    def write_snapshot(self, table: str, load: int, df: DataFrame) -> DataFrame:
        schema, path = schema_of(table_ddl(table)), self.path(table, self.snapshot_name(load))
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
        return read_parquet_or_none(self.spark, path, schema)

    # Facts ------------------------------------------------------------------------------------
    def read_facts(self, table: str, loads: list[int] | None = None) -> DataFrame:
        """The facts of all processed loads, or of the given loads whether or not they are finished."""
        schema = schema_of(table_ddl(table))
        df = read_parquet_or_none(self.spark, self.path(table), schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        wanted = self.processed_loads() if loads is None else loads
        columns = [c for c in schema.fieldNames() if c not in ("event_month", "batch_id")]
        facts = df.filter(self._current() & F.col("batch_id").isin(wanted)).select(*columns, "event_month", "batch_id")
        return self.without_corrected(facts, "source_row_id")

    def write_facts(self, table: str, load: int, df: DataFrame) -> int:
        """Writes one load's facts by sale month in place of all it wrote before; returns rows."""
        cols = [c for c in schema_of(table_ddl(table)).fieldNames() if c != "batch_id"]
        written = Observation()
        (df.select(*cols).observe(written, F.count(F.lit(1)).alias("rows"))
         .hint("rebalance", "event_month").write
         .mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("event_month").parquet(self.path(table, f"version={self.version}", f"batch_id={load}")))
        got = observed(written)
        if got is None:
            return df.count()
        return int(got["rows"])

    # Per-load line sets (staging, typed, quarantine) -------------------------------------
    def write_lines(self, name: str, batch: int, df: DataFrame, *metrics) -> dict:
        """Writes one load's lines; returns the given metrics (aggregate columns) observed while writing."""
        seen = Observation()
        metrics = metrics or (F.count(F.lit(1)).alias("rows"),)
        path = self.path(name, f"version={self.version}", f"batch_id={batch}")
        df.drop("batch_id").observe(seen, *metrics).write.mode("overwrite").parquet(path)
        got = observed(seen)
        if got is None:
            # No metrics arrive for an empty write: compute them from the input instead.
            got = df.agg(*metrics).first().asDict()
        return got

    def read_lines(self, name: str, schema_ddl: str, batches: list[int] | None = None) -> DataFrame | None:
        df = read_parquet_or_none(self.spark, self.path(name), schema_of(schema_ddl))
        if df is None:
            return None
        df = df.filter(self._current()).drop("version")
        return df if batches is None else df.filter(F.col("batch_id").isin(list(batches)))

    def without_corrected(self, lines: DataFrame, id_col: str) -> DataFrame:
        """The lines without values that a later load has corrected.

        Corrections are few and stored by themselves, so the planner sends them to the lines."""
        corrections = self.read_lines("corrections", CORRECTIONS)
        if corrections is None:
            return lines
        # What an unfinished load corrects doesn't count yet.
        corrections = corrections.filter(F.col("batch_id").isin(self.processed_loads()))
        newest = corrections.groupBy(F.col("source_system").alias("_system"), F.col("id").alias("_id")).agg(F.max("batch_id").alias("_newest"))
        joined = lines.join(newest, (F.col("source_system") == F.col("_system")) & (F.col(id_col) == F.col("_id")), "left")
        return joined.filter(F.col("_newest").isNull() | (F.col("batch_id") >= F.col("_newest"))).drop("_system", "_id", "_newest")

    # Staged line ids, bucketed by id ------------------------------------------------------------
    def staged_ids_table(self) -> str:
        """A catalog table over ``<root>/staged_ids``: partitioned by (version, batch_id,
        source_system) and bucketed by id, so the anti join of a new load against every earlier id shuffles only the
        new load. The bucket count is fixed when the table is first made and stored beside it.
        """
        if self._ids_table is not None:
            return self._ids_table
        name = "tessera_staged_ids_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        meta = self.path("control", "staged_ids_buckets")
        stored = read_parquet_or_none(self.spark, meta, schema_of("buckets int"))
        row = None if stored is None else stored.first()
        buckets = row.buckets if row is not None else max(8, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        if row is None:
            self.spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(meta)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (id STRING, version INT, batch_id INT, source_system STRING) USING parquet "
            f"PARTITIONED BY (version, batch_id, source_system) CLUSTERED BY (id) INTO {buckets} BUCKETS "
            f"LOCATION '{self.path('staged_ids')}'")
        if path_exists(self.spark, self.path("staged_ids")):
            # The catalog learns the folders written by earlier sessions.
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._ids_table = name
        return name

    def staged_ids(self, before: int) -> DataFrame | None:
        """(source_system, id) of every line staged by loads before ``before``."""
        name = self.staged_ids_table()
        if not path_exists(self.spark, self.path("staged_ids")):
            return None
        return self.spark.table(name).filter(self._current() & (F.col("batch_id") < before)).select("source_system", "id")

    def add_staged_ids(self, batch: int) -> None:
        """Adds one load's staged ids to the bucketed id table, in place of all that load added before."""
        name = self.staged_ids_table()
        self.read_lines("staging", STAGED_DDL, [batch]).select("id", "source_system").createOrReplaceTempView(f"{name}_new")
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (version = {self.version}, batch_id = {int(batch)}, source_system) "
                           f"SELECT id, source_system FROM {name}_new")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)

    # Audit log -------------------------------------------------------------------------------
    def append_log(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, LOAD_LOG).coalesce(1).write.mode("append").parquet(
                self.path("control", "load_log"))

    def read_log(self) -> DataFrame:
        df = read_parquet_or_none(self.spark, self.path("control", "load_log"), schema_of(LOAD_LOG))
        return df if df is not None else self.spark.createDataFrame([], LOAD_LOG)


@dataclass
class LoadContext:
    """Everything one load reads: the previous state, this load's typed lines and its date."""

    wh: Warehouse
    batch: int
    load_date: _dt.date
    previous: int | None
    typed: DataFrame | None = None
    current: dict = field(default_factory=dict)
    held: dict = field(default_factory=dict)
    # The state that this load replaces, whose surrogate keys its members keep.
    replaced: Warehouse | None = None

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def before(self, table: str) -> DataFrame | None:
        """The table's snapshot after the previous load, or None before the first."""
        return self.wh.read_snapshot(table, self.previous)

    def after(self, table: str) -> DataFrame:
        """The table's snapshot written by this load."""
        if table not in self.current:
            self.current[table] = self.wh.read_snapshot(table, self.batch)
        return self.current[table]

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Writes the table's new state as this load's snapshot."""
        self.current[table] = self.wh.write_snapshot(table, self.batch, df)
        self.held[table] = self.wh.snapshot_name(self.batch)
        return self.current[table]

    def keep(self, table: str) -> DataFrame | None:
        """The load leaves the table unchanged: its state stays in the previous snapshot."""
        if self.previous is None:
            raise ValueError(f"{table} has no earlier snapshot to keep")
        self.held[table] = self.wh.loads[self.previous].snapshots[table]
        self.current[table] = self.before(table)
        return self.current[table]

    def numbered_before(self, table: str) -> DataFrame | None:
        """The table as the replaced loads had left it, or None when nothing is replaced."""
        return None if self.replaced is None else self.replaced.read_snapshot(table, max(self.replaced.processed_loads()))
