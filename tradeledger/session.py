"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app_name: str = "tradeledger", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the ledger jobs.

    The session zone is UTC because every time in the ledger is UTC, adaptive
    execution re-plans joins and skewed shuffles at run time, and the web UI
    stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all ledger times use."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, which every executor must
    reach. Only a session that runs on one machine may leave it unset.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tradeledger"
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


# Folders that this process has made under the work folder.
_OWN_DIRS: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    path = f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
    _OWN_DIRS.add(path)
    return path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` gave out in this process; refuse any other."""
    if path not in _OWN_DIRS:
        raise ValueError(f"not made by this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN_DIRS.discard(path)


def store_table(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor recomputes from the written
    table, and lets several plans read one result without recomputing it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
