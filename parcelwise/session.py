"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKEHOUSE_CONF = "spark.parcelwise.lakehouse"


def local_session(app: str = "parcelwise", cores: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there. The setting must be
    made by whoever starts the session; the library never invents a
    machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def lakehouse_root(spark: SparkSession) -> str:
    """Root of the published tables.

    ``spark.parcelwise.lakehouse`` names it. When unset, each call gets a fresh
    folder under the shared checkpoint folder, so independent runs never
    overwrite each other's tables.
    """
    root = spark.conf.get(LAKEHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark)}/lakehouse-{uuid.uuid4().hex[:12]}"
