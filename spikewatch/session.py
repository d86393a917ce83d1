"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in bytes of key text plus a per-row overhead, that is ever broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
# A stream's state is cut into at most so many parts, or one for each core if that is more.
STATE_TASKS = 8
# Rows that a stateful query hands to Python at once.
STATE_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and lineage cuts go below it, because
    it is shared by every executor. The setting is read from the session and
    never invented here; a missing setting is an error.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the job needs a shared folder for "
            "checkpoints and landed tables"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, key_cols: list[str],
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``F.broadcast(df)`` when its measured size is within ``max_bytes``.

    The size is measured, not estimated: one small aggregate over ``df`` adds
    up the key bytes and a fixed overhead per row. Above the bound the plain
    DataFrame is returned and Spark plans a shuffle join instead.
    """
    measured = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
                   for c in key_cols), F.lit(0))).alias("bytes"),
    ).first()
    n = measured["n"] or 0
    total = (measured["bytes"] or 0) + n * ROW_OVERHEAD_BYTES
    return F.broadcast(df) if total <= max_bytes else df


def with_settings(spark: SparkSession, settings: dict[str, str], start: Callable):
    """What ``start`` returns; queries that it starts keep the ``settings``, the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state_tasks(spark: SparkSession) -> dict[str, str]:
    """Settings for a query with state: no more shuffle partitions than the cores can work on at once, and large pieces.

    Every micro-batch opens a state store and starts Python for each partition, even if it has no rows.
    A query keeps the number it was first started with. A key's whole state goes to Python again with
    every piece of the key's rows.
    """
    name = "spark.sql.shuffle.partitions"
    most = max(STATE_TASKS, spark.sparkContext.defaultParallelism)
    return {name: str(min(int(spark.conf.get(name)), most)),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(STATE_ROWS)}
