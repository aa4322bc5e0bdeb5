"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC timestamps, Arrow batches for Python UDFs,
# adaptive execution for skewed shuffles, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
    # One BLAS thread per Python worker: Spark already runs one worker per core.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "inkwell") -> SparkSession:
    """A local session with the recommended settings, for trials and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors and the driver must
    see the same files. In local mode, where the machine is the whole cluster, a fresh
    folder is made and set as the checkpoint folder when the setting is absent.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="inkwell-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/inkwell/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whatever their working folder.

    The package is zipped once per session and handed to ``addPyFile``, which copies
    it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="inkwell-pkg-"), "inkwell.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _shipped.add(key)
