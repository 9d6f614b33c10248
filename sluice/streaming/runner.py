"""Starting streams over table folders and running them to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.files import _fs
from sluice.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream; new files that land are picked up as new micro-batches."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", available_now: bool = True,
                      query_name: str | None = None, processing_time: str | None = None):
    """Run ``handler(batch, batch_id)`` on every micro-batch.

    With ``available_now`` the query processes what is there and stops (a
    scheduled run); otherwise it keeps running, one micro-batch per
    ``processing_time`` interval when given, and the started query is
    returned. Restarting with the same checkpoint resumes after the last
    committed batch.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
