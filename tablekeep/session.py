"""Session helpers: the shared work folder and table paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tablekeep", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster names it (or the checkpoint
    folder already set on the context).  Only a local session without either
    gets a fresh folder of its own, so that tests and single-machine runs
    work; a cluster session without the setting is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        return jdir.get().rstrip("/")
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tablekeep-")
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's versions under the work root."""
    return f"{work_root(spark)}/tablekeep/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/tablekeep/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the work root and
    read it back.

    Used where several steps consume one expensive intermediate: it is
    computed once, later filters cannot be pushed back into its expressions
    (which would evaluate them again), and the lineage is cut, so a lost
    executor costs a reread rather than a recomputation.  Rows of several
    megabytes need ``file_rows``, the most rows of a file (0: any number), since
    a reader holds up to 4,096 rows of its file at once."""
    path = f"{run_folder(df.sparkSession, job)}/{name}"
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
