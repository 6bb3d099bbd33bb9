"""Session settings and the shared folder for written tables.

Jobs that persist results (samples, splits, models, indexes, stream state)
write below the folder the cluster names in ``spark.checkpoint.dir``, so every
executor sees the same files and lineage can be cut by reading them back.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "shelfrec", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    return None


def is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; a local session without one gets a fresh
    private folder. On a cluster that would be invisible to executors, so it is an error."""
    root = checkpoint_root(spark)
    if root is None:
        if not is_local(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfrec-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


OUTPUT_ROOT_CONF = "spark.shelfrec.outputDir"


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path for tables a job writes: below ``spark.shelfrec.outputDir`` when
    set, else below the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/shelfrec"
    return "/".join([root.rstrip("/"), *parts])


def dataset_name(data_dir: str) -> str:
    """A short name for a folder of input tables, used to key written outputs."""
    return os.path.basename(os.path.normpath(data_dir)) or "data"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfrec`` importable by Python workers (once per application).

    Steps that run Python on executors (Arrow-batched pandas functions) need
    the package there. When it is imported from a source folder, it is zipped
    on the driver and registered with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    import shelfrec

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(shelfrec.__file__))
    parent = os.path.dirname(package_dir)
    if os.path.isdir(package_dir):
        folder = tempfile.mkdtemp(prefix="shelfrec-code-")
        archive = os.path.join(folder, "shelfrec.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(dirpath, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)
