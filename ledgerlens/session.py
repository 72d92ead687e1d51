"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or keep state between runs (stream checkpoints,
versioned store deltas, fitted statistics) write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; it is never replaced by a machine-local default.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEYS = ("spark.checkpoint.dir",)
# Streaming state (seen positions, per-key versions, running counts) can be
# large; RocksDB keeps it off the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "ledgerlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins split at run time; the session time zone is UTC so that
    rendered timestamps agree with the stored text.  Generated methods are
    capped at the size HotSpot still compiles to native code (8000 bytes):
    message validation builds large expressions, and a larger method would
    run interpreted, several times slower.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Runtime settings the jobs are tuned for; see ``build_session``.
RUNTIME_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs are tuned for to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def prepare(spark: SparkSession) -> SparkSession:
    """Give a session what the jobs need; reading a table does this.

    The settings they are tuned for, UTC as time zone, and this package on the
    Python workers.  On a single machine (a ``local`` master) without a
    checkpoint folder, a new temporary one is set, once a session.
    """
    sc = spark.sparkContext
    apply_runtime_settings(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        checkpoint_root(spark)
    except RuntimeError:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises ``RuntimeError`` when none is set: on a cluster, a job that needs
    durable scratch space must not fall back to a local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        for key in _CHECKPOINT_KEYS:
            root = sc.getConf().get(key) or spark.conf.get(key, None)
            if root:
                break
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlens/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: Spark then knows its size, and joins it accordingly."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Python workers unpickle functions that refer to this package; on a
    cluster it is normally installed on every node.  Otherwise this zips it
    in memory, writes the archive to the shared checkpoint folder and
    distributes it with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ledgerlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith((".py", ".txt")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buffer.getvalue()
    target = f"{checkpoint_root(spark)}/ledgerlens/code/{hashlib.sha256(data).hexdigest()[:16]}/ledgerlens.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    sc._ledgerlens_shipped = True
