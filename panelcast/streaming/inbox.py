"""Stream incoming Parquet files from an inbox (landing) directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# The columns that the streams read; input files may contain additional columns.
REPORT_SCHEMA = "report_id bigint, date_text string, district_id bigint, requisitions_de_vente bigint"
FILE_SCHEMA = "file_id bigint, kind string, file_text string"

MAX_BYTES_PER_BATCH = 16 * 2**30


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the inbox as a stream, capping the micro-batch size regardless of the backlog."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(inbox_dir)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
