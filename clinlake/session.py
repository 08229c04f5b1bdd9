"""Session helpers: a tuned SparkSession, the lake folder and the checkpoint folder.

Output tables are written under the *lake* folder. It is taken from the session setting
``clinlake.lake.dir`` when present, else from ``spark.sql.warehouse.dir`` - on a cluster
both name shared storage. Checkpoints use the cluster's ``spark.checkpoint.dir``; only when
the session has none is a folder inside the lake used.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "clinlake.lake.dir"
ROWS_PER_TASK = 200_000
TASK_BYTES = "8m"  # compressed; adaptive execution joins smaller partitions up to this size
ROWS_PER_BATCH = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "clinlake", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time, and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def lake_root(spark: SparkSession) -> str:
    """Folder that receives the tables this library writes."""
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/clinlake"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``spark.checkpoint.dir`` or the lake if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or lake_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sized_shuffles(spark: SparkSession, *tables: DataFrame):
    """A context in which shuffles are dealt to more tasks the more rows the stored ``tables`` have.

    A fixed number of partitions makes each task sort and group ever more rows in memory, until it spills them.
    The session's own number holds where it is larger. The rows are counted from the Parquet footers.
    """
    needed = sum(table.count() for table in tables) // ROWS_PER_TASK + 1
    partitions = max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _settings(spark, {"spark.sql.shuffle.partitions": str(partitions),
                             "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES})


def small_batches(spark: SparkSession):
    """A context in which Python workers get at most ``ROWS_PER_BATCH`` rows at a time, so that whole texts take little memory."""
    rows = int(spark.conf.get(_BATCH_CONF))
    return _settings(spark, {_BATCH_CONF: str(min(rows, ROWS_PER_BATCH) if rows > 0 else ROWS_PER_BATCH)})


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, whose shuffle files are removed once it is written.

    Spark otherwise keeps them until the driver collects garbage, so the rounds of an iterative job pile up on
    the executors' disks. Nothing reads them again: a lost executor's part is read from the checkpoint.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    with _settings(spark, {_CLEANUP_CONF: "true"}):
        return df.select("*").checkpoint()  # a new plan, since the setting is read when one is made


def dataset_tag(folder: str) -> str:
    """A short, readable name for an input folder, used to separate outputs of different inputs."""
    base = folder.rstrip("/").split("/")[-1] or "root"
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    return f"{safe}-{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex[:8]}"


def new_run_id(label: str = "run") -> str:
    """A fresh, sortable identifier for one run; every run writes into its own folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"
