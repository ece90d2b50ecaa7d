"""Stored tables: versioned publishing of a set of tables, and upserts by partition.

Publishing writes every table of a set under a new version folder and commits the set
by writing its manifest last. Readers only see versions whose manifest completed, so a
failed or half-written refresh leaves the earlier set readable.

Upserts rewrite only the partitions that hold changed keys. Their new content goes into
folders of a new version beside the old ones; a list of each partition's current folder,
written last, commits it. No file is ever overwritten, so a write that stops halfway
changes nothing for readers and can simply be repeated. Superseded folders stay until
the operator of the table deletes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest"
PIECES = 8  # of a partition, that different tasks may merge and write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version() -> str:
    """Sortable version name: UTC milliseconds then a random suffix."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_set(spark: SparkSession, base: str, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, Sequence[str]] | None = None,
                parallel_writes: int = 4, version: str | None = None,
                written: Sequence[str] = ()) -> tuple[str, DataFrame]:
    """Write the tables as one new version under ``base`` and commit it.

    Independent tables are written by concurrent Spark jobs (``parallel_writes`` at a
    time), so small tables do not leave the cluster idle one after another. Returns the
    version folder and a (tabla, filas) DataFrame of row counts, counted from the
    written files. The manifest, written last and only if every table was written, is
    the commit marker. Tables that the caller has already written to the new folder
    ``version`` are named in ``written`` and only counted.
    """
    from concurrent.futures import ThreadPoolExecutor

    partition_by = partition_by or {}
    version = version or f"{base.rstrip('/')}/{new_version()}"

    def write(item):
        name, df = item
        w = df.write.mode("errorifexists")
        if name in partition_by:
            w = w.partitionBy(*partition_by[name])
        w.parquet(f"{version}/{name}")
        return count(name)

    def count(name):
        return name, spark.read.parquet(f"{version}/{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        counts = list(pool.map(write, tables.items())) + [count(name) for name in written]
    manifest = spark.createDataFrame(counts, "tabla string, filas bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{version}/{MANIFEST}")
    return version, spark.read.parquet(f"{version}/{MANIFEST}")


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder under ``base``, or None."""
    for name in reversed(list_dirs(spark, base)):
        if path_exists(spark, f"{base.rstrip('/')}/{name}/{MANIFEST}/_SUCCESS"):
            return f"{base.rstrip('/')}/{name}"
    return None


def read_published(spark: SparkSession, base: str, table: str, schema: str | StructType | None = None) -> DataFrame:
    """Read one table of the newest committed version."""
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{version}/{table}")


def overwrite_atomically(df: DataFrame, base: str) -> str:
    """Replace a whole table: write a new version, then it becomes the latest committed one."""
    spark = df.sparkSession
    version, _ = publish_set(spark, base, {"data": df})
    return version


def _latest_commit(spark: SparkSession, path: str) -> str | None:
    done = [c for c in list_dirs(spark, f"{path}/commits") if path_exists(spark, f"{path}/commits/{c}/_SUCCESS")]
    return done[-1] if done else None


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table has been written to its end at least once."""
    return _latest_commit(spark, path) is not None


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed state of a partitioned table; later commits don't change this DataFrame.

    The driver holds one folder name per partition, fewer than the file names that any scan lists.
    """
    commit = _latest_commit(spark, path)
    if commit is None:
        raise FileNotFoundError(f"no committed table under {path}")
    folders = [r.folder for r in spark.read.parquet(f"{path}/commits/{commit}").select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    data = f"{path}/data"
    columns = spark.createDataFrame([], schema).columns
    return (spark.read.schema(f"{schema}, version string").option("basePath", data)
            .parquet(*[f"{data}/{f}" for f in folders]).select(*columns))


def replace_partitions(content: DataFrame, touched: DataFrame | None, path: str,
                       partition_cols: Sequence[str], schema: str, gathered: bool = False) -> None:
    """Commit ``content`` as the whole new content of the ``touched`` partitions.

    ``touched`` holds partition column values; those without rows in ``content`` become empty.
    None replaces the whole table. Rows are gathered by partition before the write, in pieces of
    bounded size, so a partition gets few files and a large one doesn't end in one task;
    ``gathered`` content already is and isn't shuffled again.
    Partition values must be numbers, dates or plain words. One writer at a time.
    """
    spark = content.sparkSession
    before = _latest_commit(spark, path)
    number = int(before.split("-")[0]) + 1 if before else 1
    version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    data = f"{path}/data"
    written = f"{data}/version={version}"
    columns = spark.createDataFrame([], schema).columns
    rows = content.select(*columns)
    if not gathered:
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_cols])
    rows.write.partitionBy(*partition_cols).parquet(written)
    folder = F.regexp_extract("_metadata.file_path", "/(version=.*)/[^/]*$", 1).alias("folder")
    current = spark.read.schema(schema).parquet(written).select(*partition_cols, folder).distinct()
    if before and touched is not None:
        listed = spark.read.schema(current.schema).parquet(f"{path}/commits/{before}")
        gone = touched.select(*[F.col(c).alias(f"_t_{c}") for c in partition_cols]).distinct()
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in partition_cols))
        current = current.union(listed.join(gone, same, "left_anti"))
    current.coalesce(1).write.parquet(f"{path}/commits/{version}")


def upsert_partitions(updates: DataFrame, path: str, keys: Sequence[str],
                      partition_cols: Sequence[str], schema: str, keep=None) -> None:
    """Replace or add rows by key in a partitioned table, rewriting touched partitions.

    ``updates`` carry the partition columns, which must follow from the keys. Of several rows
    with one key any one counts. An updated key whose new row fails ``keep`` is removed instead. Applying the same updates again
    gives the same table. Partitions without updated keys are left untouched.
    """
    spark = updates.sparkSession
    columns = spark.createDataFrame([], schema).columns
    kept = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))  # may use columns that aren't stored
    rows, touched = updates.select(*columns, F.lit(True).alias("_new"), kept.alias("_kept")), None
    if is_stored(spark, path):
        touched = updates.select(*partition_cols)
        # One row per partition, as the driver's list of folders has.
        wanted = F.broadcast(touched.distinct().toDF(*[f"_t_{c}" for c in partition_cols]))
        stored = read_partitions(spark, path, schema).join(wanted, reduce(Column.__and__, (
            F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in partition_cols)), "left_semi")
        rows = stored.select(*columns, F.lit(False).alias("_new"), F.lit(True).alias("_kept")).union(rows)
    # This one shuffle serves the choice by key and the write: a task holds whole pieces of partitions.
    pieces = rows.withColumn("_piece", F.pmod(F.xxhash64(*keys), F.lit(PIECES))).repartition(*partition_cols, "_piece")
    known = list(dict.fromkeys([*partition_cols, *keys]))
    state = F.struct("_kept", *[c for c in columns if c not in known])
    newest = pieces.groupBy(*known, "_piece").agg(F.max_by(state, "_new").alias("_state")).select(*known, "_state.*")
    replace_partitions(newest.where("_kept"), touched, path, partition_cols, schema, gathered=True)
