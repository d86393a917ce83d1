"""Table layouts for landing and merging results.

- ``write_table``: a plain parquet table, written once.
- ``write_by_day``: a table partitioned by UTC event date; a rerun replaces
  exactly the dates it covers (dynamic partition overwrite) and leaves the
  others unchanged.
- ``upsert``: a table keyed by a column, kept as numbered snapshots
  ``v=00000001, v=00000002, ...``. A merge reads the newest snapshot, replaces
  rows whose key is in the update, adds the rest and writes the next snapshot;
  readers always read the newest complete one. Old snapshots stay, which keeps
  a reader that started earlier consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators.profile import event_date

SNAPSHOT_PREFIX = "v="


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new parquet table at ``path`` and return the path."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_by_day(df: DataFrame, path: str, ms_col: str = "event_time_ms") -> str:
    """Write rows partitioned by ``event_date``; rewrite only the dates present in ``df``."""
    out = df.withColumn("event_date", event_date(ms_col))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))
    return path


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_by_day`` (the date comes back as a column)."""
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, root: str) -> list[int]:
    """Complete snapshot numbers under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                found.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(found)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{version:08d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of an upsert table, or None when there is none."""
    versions = snapshots(spark, root)
    return spark.read.parquet(snapshot_path(root, versions[-1])) if versions else None


def upsert(updates: DataFrame, root: str, key: str) -> str:
    """Merge ``updates`` into the keyed table at ``root``: update matches, insert the rest.

    Rows of ``updates`` that repeat a key are first reduced to one row per key
    (the one with the largest values, so the choice is deterministic); the
    target never holds a key twice. Returns the path of the snapshot written.
    """
    spark = updates.sparkSession
    cols = updates.columns
    one_per_key = (updates.groupBy(key).agg(F.max(F.struct(*[c for c in cols if c != key])).alias("_r"))
                   .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key])
                   .select(*cols))
    current = read_current(spark, root)
    merged = one_per_key if current is None else (
        current.select(*cols).join(one_per_key.select(key), on=key, how="left_anti").unionByName(one_per_key))
    versions = snapshots(spark, root)
    target = snapshot_path(root, (versions[-1] + 1) if versions else 1)
    merged.write.mode("errorifexists").parquet(target)
    return target
