"""Export to an external database and bronze extracts.

The legacy settlement database takes appended rows through JDBC. When no JDBC
URL is configured (``spark.parcelwise.export.url``), rows are appended to a
Parquet table under the lakehouse ``export`` layer instead, so the job still
runs end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.sources.tables import Lakehouse

EXPORT_URL_CONF = "spark.parcelwise.export.url"


def export_rows(spark: SparkSession, rows: DataFrame, table: str, properties: dict[str, str] | None = None, num_partitions: int = 8) -> None:
    """Append rows to an external table (JDBC when configured, else the lakehouse export layer).

    ``num_partitions`` bounds the number of concurrent database connections.
    """
    url = spark.conf.get(EXPORT_URL_CONF, None)
    if url:
        rows.repartition(num_partitions).write.mode("append").jdbc(url, table, properties=properties or {})
    else:
        lake = Lakehouse.for_session(spark)
        rows.write.mode("append").parquet(lake.path("export", table))
