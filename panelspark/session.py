"""Session helpers: a configured local session for scripts and tests, and shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC dates, adaptive execution (runtime broadcast conversion,
#: partition coalescing and skew-join splitting) and Arrow transfer for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelspark") -> SparkSession:
    """Build (or reuse) a local session with the library's defaults; for scripts and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
    temporary folder; on a cluster the setting must name shared storage, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="panelspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for written results when the caller names none: ``panelspark.output.dir`` if set,
    else a folder beside the session's checkpoints."""
    configured = spark.conf.get("panelspark.output.dir", None)
    if configured:
        return configured
    # The configured checkpoint folder itself, not the per-application subfolder Spark creates in it,
    # so that a restarted application finds the outputs of the stopped one.
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = shared or checkpoint_dir(spark)
    return base.rstrip("/") + "/panelspark-output"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the output root (nothing is created until written)."""
    return f"{output_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def strip_scheme(path: str) -> str:
    """Local filesystem path of a ``file:`` URI (other schemes are returned unchanged)."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    return path


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or path.startswith("/") or "://" not in path


def local_exists(path: str) -> bool:
    return is_local_path(path) and os.path.exists(strip_scheme(path))


def materialize(df, label: str):
    """Write ``df`` as a Parquet table under the checkpoint folder and return a DataFrame over it.

    Cuts the lineage of a stage that later steps read several times: they scan the written table
    instead of re-deriving it, and a lost executor does not force recomputation of the stage.
    Each call writes a new, uniquely named folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/panelspark-tables/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df, *keys: str):
    """Deal the rows of ``df`` (those with equal ``keys`` together) over as many partitions as the session has cores.

    For tables of few bytes that take much work a row: adaptive execution, which looks at bytes, would leave them
    to one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (what ``--py-files`` does).

    Zips the installed package folder once per Spark application and adds it with ``addPyFile``.
    Not needed when the package is installed on the workers.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="panelspark-ship-")
    target = os.path.join(folder, "panelspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("panelspark", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
