"""Structured Streaming jobs over the incremental feeds.

Each job reads a raw feed as a file stream, keeps its per-key state in
Spark's state store (update mode) and upserts the changed keys into a
changelog table with ``foreachBatch``. Every micro-batch is written to its own
``batch_id`` partition with dynamic partition overwrite, so a batch replayed
after a failure replaces its own output: a restart from the checkpoint resumes
without double counting.

The current table is the latest row per key. So that reading it does not take
longer with every batch ever written, a snapshot of the table is taken from time
to time. A reader takes the newest complete snapshot and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.dates import descending_time_key
from parcelwise.plans.claims import status_rank
from parcelwise.functions.text import parse_money
from parcelwise.operators.ranking import best_row
from parcelwise.sources.tables import Lakehouse, is_folder


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw extract read as a file stream.

    A table that is a folder delivers its part files, a single file itself. All
    new files make one batch unless ``files_per_trigger`` limits them.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def upsert_changelog(table_path: str):
    """A ``foreachBatch`` writer that keeps each batch's updated keys in a partition of their own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{table_path}/changes"))

    return write


def last_snapshot(spark: SparkSession, table_path: str) -> int | None:
    """The last batch that the newest complete snapshot holds, if there is a snapshot."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/snapshots/upto=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def _latest(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key with its ``batch_id``, from the newest snapshot and the batches after it."""
    rows = spark.read.parquet(f"{table_path}/changes")
    upto = last_snapshot(spark, table_path)
    if upto is not None:
        snapshot = spark.read.parquet(f"{table_path}/snapshots/upto={upto}")
        rows = rows.where(F.col("batch_id") > upto).unionByName(snapshot)
    return best_row(rows, keys, [F.col("batch_id").desc()])


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest row of every key (nulls in keys compare equal)."""
    return _latest(spark, table_path, keys).select(*columns)


def take_snapshot(spark: SparkSession, table_path: str, keys: Sequence[str], every: int = 20) -> None:
    """Write the current table as a snapshot once ``every`` batches have come since the last one.

    A snapshot counts only when it is complete, so one that was broken off is
    ignored and written again. Call it between runs of the stream.
    """
    newest = spark.read.parquet(f"{table_path}/changes").agg(F.max("batch_id")).first()[0]
    since = last_snapshot(spark, table_path)
    if newest is not None and newest - (-1 if since is None else since) >= every:
        (_latest(spark, table_path, keys).withColumn("batch_id", F.col("batch_id").cast("long"))
         .write.mode("overwrite").parquet(f"{table_path}/snapshots/upto={newest}"))


def run_to_end(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``).

    Keys and rows already seen are kept in RocksDB, on disk, not in executor memory.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_changelog(table_path)).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()


def checkpoint_milestones(events: DataFrame) -> DataFrame:
    """Per waybill: first GE, latest checkpoint and its code, first delivery, distinct rows seen."""
    code = F.col("chk_codigo")
    d = events.dropDuplicates()
    return d.groupBy("gui_numero").agg(
        F.min(F.when(code == "GE", F.col("chk_fecha"))).alias("primer_ge"),
        F.max("chk_fecha").alias("ultimo"),
        F.min(F.struct(descending_time_key("chk_fecha").alias("k"), code.alias("c"))).alias("__u"),
        F.min(F.when(code == "DL", F.col("chk_fecha"))).alias("entrega"),
        F.count(F.lit(1)).alias("eventos"),
    ).select("gui_numero", "primer_ge", "ultimo", F.col("__u.c").alias("ultimo_codigo"), "entrega", "eventos")


def route_day_state(routes: DataFrame) -> DataFrame:
    """Per route and day: its site and highest dispatched, delivered and km (repeats count once)."""
    return routes.groupBy("fecha", "svc", "route_id").agg(
        F.max("envios_despachados").alias("despachados"), F.max("envios_entregados").alias("entregados"),
        F.max("km_recorridos").alias("km"))


def daily_totals(route_days: DataFrame) -> DataFrame:
    """Daily totals per client site from the per-route state."""
    return route_days.groupBy("fecha", "svc").agg(
        F.count(F.lit(1)).alias("rutas"),
        F.coalesce(F.sum("despachados"), F.lit(0)).cast("long").alias("despachados"),
        F.coalesce(F.sum("entregados"), F.lit(0)).cast("long").alias("entregados"),
        F.sum("km").alias("km"))


def claim_latest(updates: DataFrame) -> DataFrame:
    """Per case: the latest status (ties by precedence), its time and value, and distinct changes."""
    u = updates.withColumn("rango", status_rank("estado")).withColumn(
        "valor", parse_money("valor_de_la_compra")).dropDuplicates(["id_del_caso", "estado", "fecha_estado"])
    pick = F.min(F.struct(
        descending_time_key("fecha_estado").alias("a"), (-F.coalesce(F.col("rango"), F.lit(0))).alias("b"),
        F.col("estado").isNull().alias("c"), F.col("estado").alias("d"), F.col("fecha_estado").alias("e"),
        F.col("valor").alias("f")))
    return u.groupBy("id_del_caso").agg(pick.alias("__p"), F.count(F.lit(1)).alias("cambios")).select(
        "id_del_caso", F.col("__p.d").alias("estado"), F.col("__p.e").alias("fecha_estado"), "cambios",
        F.col("__p.f").alias("valor"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def _updated(spark: SparkSession, stream: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """The table ``name`` after all that is new in the stream has been taken in."""
    lake = Lakehouse.for_session(spark)
    table = lake.path("silver", name)
    run_to_end(stream, table, f"{lake.root}/_streams/{name}")
    take_snapshot(spark, table, keys)
    return current_rows(spark, table, keys, stream.columns)


def checkpoint_stream_milestones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _updated(spark, checkpoint_milestones(feed(spark, data_dir, "checkpoints")), "checkpoint_milestones", ["gui_numero"])


def route_stream_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = route_day_state(feed(spark, data_dir, "route_runs"))
    return daily_totals(_updated(spark, routes, "route_day_state", ["fecha", "svc", "route_id"]))


def claim_stream_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _updated(spark, claim_latest(feed(spark, data_dir, "claim_updates")), "claim_status", ["id_del_caso"])
