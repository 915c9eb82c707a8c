"""Session settings and the shared work folder.

Jobs that persist intermediate tables (feature matrices, model files, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. The library only reads that setting; it never picks
a folder of its own, because a machine-local folder is invisible to other
executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "cartwise", cores: str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library is tuned for.

    AQE is on so that shuffle partitions are coalesced and skewed joins split
    at run time; the UI is off because nothing reads it.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or set as the checkpoint folder.

    It is the folder as it was named, without the part that Spark adds for
    each application, so that a later application finds what this one wrote.
    Raises when there is none: writing to a local temporary folder would
    silently break on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and (own := spark.sparkContext.getCheckpointDir()):
        folder = own.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a shared folder"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for one job over one input and parameter set.

    The same inputs and parameters map to the same folder, so a rerun or a
    resumed run finds what an earlier run wrote.
    """
    digest = hashlib.sha1("|".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/cartwise/{job}/{digest}"


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run within leave no shuffle files behind.

    Otherwise the files stay until the Spark driver happens to collect its garbage, so
    a job of many steps holds those of all steps at once. For steps whose result is
    stored or gathered, as nothing reads their shuffles again.
    """
    before = spark.conf.getAll.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
