"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aeroprism import __version__

# Settings that suit large fact tables: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions.
SCALE_CONFIGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aeroprism",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONFIGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the cluster (a shared file system).
    Only a local-mode session without one gets a fresh folder of its own,
    because there the driver and the executors share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeroprism-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so that "
        "persisted intermediate tables survive the loss of an executor")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def persist(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage so that later stages reuse the same rows and a lost
    executor never forces a re-run of the upstream plan.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    # With the schema given, reading needs no job to look into the files.
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def input_version(spark: SparkSession, folder: str) -> str:
    """A short name for the present state of a folder's files.

    It changes with the name, size or modification time of any file.
    """
    files, where = _file_system(spark, folder)
    found, each = [], files.listFiles(where, True)
    while each.hasNext():
        f = each.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def lasting_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the output ``name`` lies that grows with the files of ``folder``."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/outputs/{source}/{name}"


def named_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the output ``name`` of jobs over the present files of ``folder`` lies, in any session.

    With ``spark.checkpoint.dir`` set, the place outlives the session, so later
    ones find what earlier ones saved. When the files or the library's version
    change, so does the place.
    """
    return lasting_path(spark, folder, f"{__version__}-{input_version(spark, folder)}/{name}")


def finished_outputs(spark: SparkSession, place: str) -> list[str]:
    """The folders in ``place`` that hold a table written to its end, by name."""
    files, where = _file_system(spark, place)
    found = [f.getPath().toString() for f in files.listStatus(where)] if files.exists(where) else []
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS"))


def stored_output(spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The output ``name`` of jobs over ``folder``, made only if its present files have none yet.

    No job changes a written table, so results that were returned earlier stay
    readable. Every attempt writes to a folder of its own, and only finished ones
    count; where two sessions wrote at once, all readers take the same one.
    """
    place = named_path(spark, folder, name)
    if not finished_outputs(spark, place):
        make().write.parquet(f"{place}/{uuid.uuid4().hex[:12]}")
    return spark.read.parquet(finished_outputs(spark, place)[0])
