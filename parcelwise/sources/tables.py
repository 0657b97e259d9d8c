"""Reading the raw extracts and publishing result tables.

Raw tables are Parquet, one per name, under a folder given by the caller.
Published tables live under a lakehouse root in ``bronze``, ``silver`` and
``gold`` layers. Publishing writes, then reads the written table back, so the
returned DataFrame starts from files and later stages do not recompute the
job (lineage is cut at every published table).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise.session import lakehouse_root, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw extract by name: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as tables written by several tasks are."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def staged(df: DataFrame) -> DataFrame:
    """Write an intermediate result once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and later uses read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Lakehouse:
    """Layered table store rooted at a folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Lakehouse":
        return cls(spark, lakehouse_root(spark))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace a table, schema included, and return it as read back."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, name))
        # With its schema given, an empty table can be read and partition columns keep their types.
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name)).select(*df.columns)

    def replace_mapped(self, df: DataFrame, layer: str, name: str, mapping: dict[str, str],
                       schema: StructType | None = None, create: bool = True) -> DataFrame:
        """Replace rows through a fixed column mapping ``{target: source}``.

        With ``create=False`` the target must already exist. With a schema, the
        mapped frame is cast to it, so a source type change fails loudly.
        """
        if not create and not self.exists(layer, name):
            raise FileNotFoundError(f"{layer}.{name} does not exist and creation is refused")
        mapped = df.select(*[F.col(src).alias(tgt) for tgt, src in mapping.items()])
        if schema is not None:
            mapped = mapped.to(schema)
        return self.replace(mapped, layer, name)
