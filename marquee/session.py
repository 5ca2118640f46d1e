"""Session helpers: a sensible SparkSession, the shared work folder and lineage cuts.

The library never owns a cluster. Callers pass their own ``SparkSession``; these helpers
only read its settings, and fill in local defaults where a setting is missing (for example
on a laptop or in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "marquee", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE stays on so that shuffle partitions are coalesced and skewed join partitions are
    split at run time. Time is UTC so that hour buckets do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as the session names it.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), because a folder
    on one machine is not visible to the others. A local session without the setting gets
    a fresh temporary folder, which is then registered with the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="marquee-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables and stream state a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded copy.

    Iterative jobs call this every few rounds so that plans stay short and a lost executor
    costs only the work since the last cut, not the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist(df: DataFrame) -> DataFrame:
    """Keep ``df`` for reuse within one job; blocks lost with an executor are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small table of literal rows (a result of a few numbers, a band list).

    Built from literal expressions, so it plans as a local relation and needs no Python
    worker at run time.
    """
    schema = T.StructType.fromDDL(ddl) if hasattr(T.StructType, "fromDDL") else spark.createDataFrame([], ddl).schema
    fields = schema.fields
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
