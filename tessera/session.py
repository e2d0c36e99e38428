"""Session settings and the shared working folder.

Jobs that materialise intermediate tables (checkpoints, the warehouse itself, exported
files) write under the folder the cluster names in ``spark.checkpoint.dir``. Only when a
session has none (a local run) is a local folder chosen. Folders built from given inputs
are named by a fingerprint of those inputs and published once complete, so later sessions
reuse them and a half-built folder is never read.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

# Settings a job of this library relies on; everything else stays with the cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Code for a whole stage over some forty columns is longer than the JVM compiles, so it would be
    # interpreted row by row. Above this size Spark generates shorter functions.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"
SPARK_BROADCAST_LIMIT = 10 << 20
# A table's size is estimated from its compressed files and the columns read. Keys take more than
# that in a broadcast, and several steps of a load run at once, so the driver holds many.
SMALL_TABLE = 1 << 20


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Applies the settings the jobs rely on to an existing session.

    Spark's own limit for broadcast tables is lowered; one that the cluster has chosen stays."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    if spark.conf.get(BROADCAST_LIMIT).removesuffix("b") == str(SPARK_BROADCAST_LIMIT):
        spark.conf.set(BROADCAST_LIMIT, str(SMALL_TABLE))


@contextmanager
def without_broadcasts(spark: SparkSession):
    """Joins of this session are shuffled meanwhile, unless a broadcast is asked for by name.

    Each broadcast table takes some 35 MB of the driver however small it is, and a refresh has
    over a hundred joins, several of them at once."""
    limits = [BROADCAST_LIMIT, ADAPTIVE_BROADCAST_LIMIT]
    before = {name: spark.conf.get(name, None) for name in limits}
    for name in limits:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _require_local(spark: SparkSession) -> None:
    """Without a configured folder only a local session may go on: executors elsewhere share no local disk."""
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        _require_local(spark)
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")))
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The folder shared by sessions: the configured checkpoint folder, or the one given to
    ``setCheckpointDir`` (Spark adds a per-session subfolder below it)."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            _require_local(spark)
        base = configured or os.path.join(os.environ.get("TMPDIR", tempfile.gettempdir()), "tessera-work")
        spark.sparkContext.setCheckpointDir(base)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/").rsplit("/", 1)[0]


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of every file under the given paths, hashed."""
    parts = []
    for path in paths:
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def stable_folder(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder under the shared work root named by its inputs, so later sessions can reuse it."""
    digest = hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{name}-{digest}"


COMPLETE_MARKER = "_TESSERA_COMPLETE"


def publish_once(spark: SparkSession, final: str, build) -> str:
    """Returns ``final`` when a complete build is there; otherwise builds into a fresh folder,
    marks it complete and renames it to ``final``. If another build won the rename, that one is
    used and this run's own folder is removed."""
    marker, fs = _fs(spark, f"{final}/{COMPLETE_MARKER}")
    if fs.exists(marker):
        return final
    own = f"{final}.build-{uuid.uuid4().hex[:12]}"
    build(own)
    done, _ = _fs(spark, f"{own}/{COMPLETE_MARKER}")
    fs.create(done).close()
    src, _ = _fs(spark, own)
    dst, _ = _fs(spark, final)
    if not fs.exists(dst) and fs.rename(src, dst):
        return final
    if fs.exists(marker):
        fs.delete(src, True)
        return final
    return own


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that serves it (local, HDFS, object stores)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def read_parquet_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Reads a Parquet table, or returns None when the path does not exist yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
