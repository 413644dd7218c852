"""Session helpers: building a session, shipping the package to Python workers,
and choosing a shared working folder for job outputs and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", app: str = "spreadlab", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are planned for: adaptive query
    execution with skew-join splitting and runtime broadcast conversion, Arrow
    transfer for pandas UDFs, and the Spark UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.  Only in local mode,
    when nothing is set, a fresh folder under /tmp is taken and registered."""
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root


def _local_path(uri: str) -> str | None:
    if uri.startswith("file:"):
        p = uri[5:]
        while p.startswith("//"):
            p = p[1:]
        return p
    if "://" not in uri and not uri.startswith("hdfs:"):
        return uri
    return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root.  Runs never
    share a folder, so nothing has to be cleared between runs."""
    root = shared_root(spark).rstrip("/")
    path = f"{root}/spreadlab/{job}-{uuid.uuid4().hex[:12]}"
    local = _local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``spreadlab`` importable in Python workers (once per SparkContext)."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="spreadlab-pkg-", dir="/tmp")
    zpath = os.path.join(out_dir, "spreadlab.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
