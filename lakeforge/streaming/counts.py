"""Stateful running counts over a stream, kept in the checkpoint's state
store so they survive restarts.

Sinks write one folder per micro-batch id and overwrite it on replay, so
re-running a micro-batch after a failure changes nothing; the table's
current state is the newest batch folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.changes import upsert
from lakeforge.session import list_files, path_exists, read_text_file, write_text_file


def running_counts(stream: DataFrame, key: Column, key_name: str, count_name: str = "count") -> DataFrame:
    return stream.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def _batches(spark: SparkSession, target: str) -> list[int]:
    if not path_exists(spark, target):
        return []
    ids = set()
    for path, _ in list_files(spark, target):
        for seg in path.split("/"):
            if seg.startswith("batch="):
                ids.add(int(seg[len("batch="):]))
    return sorted(ids)


def latest_state(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The newest complete micro-batch folder of ``target``, which the sinks
    name only after they have written it."""
    latest = read_text_file(spark, f"{target}/_LATEST")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/batch={latest}")


def write_complete(target: str):
    """foreachBatch sink for complete mode: each batch holds the full result."""
    def sink(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/batch={epoch}")
        write_text_file(df.sparkSession, f"{target}/_LATEST", str(epoch))
    return sink


def upsert_updates(target: str, key: str, schema: str):
    """foreachBatch sink for update mode: the changed keys of a batch are
    merged into the state as of the previous batch and written as this
    batch's folder (a replay recomputes the same folder)."""
    def sink(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        earlier = [i for i in _batches(spark, target) if i < epoch]
        base = (spark.read.schema(schema).parquet(f"{target}/batch={earlier[-1]}") if earlier
                else spark.createDataFrame([], schema))
        upsert(base, df, key, check_unique=False, null_safe=True).write.mode("overwrite").parquet(f"{target}/batch={epoch}")
        write_text_file(spark, f"{target}/_LATEST", str(epoch))
    return sink


def run_counts(stream: DataFrame, key: Column, key_name: str, count_name: str, target: str, checkpoint: str,
               mode: str = "complete", available_now: bool = True, every_seconds: int = 5):
    """Start (and with ``available_now`` finish) the running count query in
    ``complete`` or ``update`` output mode."""
    counts = running_counts(stream, key, key_name, count_name)
    schema = f"{key_name} string, {count_name} bigint"
    sink = write_complete(target) if mode == "complete" else upsert_updates(target, key_name, schema)
    writer = counts.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{every_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query
