"""Stream files from a landing directory and publish them to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderscreen.schemas import SCHEMAS
from tenderscreen.session import materialize, temporary_steps
from tenderscreen.sources import storage
from tenderscreen.sources.warehouse import Warehouse


def read_deliveries(
    spark: SparkSession, landing_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def publish_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    publish: Callable[[Warehouse, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``publish`` with the latest warehouse version and each micro-batch.

    The query processes all available data and stops, or keeps polling if given a
    ``trigger_interval`` such as ``"15 minutes"``. Each micro-batch ID is committed atomically with
    its output, so a batch that Spark replays after a crash is detected and skipped.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = storage.read_json(spark, f"{checkpoint_dir}/metadata")["id"]
        snapshot = Warehouse.open(spark, warehouse.root, warehouse.seed)
        if snapshot.progress.get(query_id, -1) < batch_id:
            with temporary_steps(spark):
                publish(
                    snapshot.with_progress(query_id, batch_id),
                    materialize(batch_df, spark),
                )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_dir).start()
