"""Shared pieces of the incremental jobs.

Sources are file streams over a landing folder: every new Parquet file, alone or in
a folder of files, is a delivery, read in arrival order.  Sinks are partitioned Parquet tables updated
by ``foreachBatch``.  A micro-batch writes new versions of the partitions it
touches into folders of their own, and one small file, put in place last,
switches all tables of the stream to them.  A stop at any moment leaves the state
of the last switch whole, and the replay starts from it.  Merges keep the latest
version of every key, so a micro-batch replayed after its switch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.versions import latest_per_key
from ..storage import SwitchedTables, shared_path, source_key


def landing_path(spark: SparkSession, folder: str, pattern: str) -> str:
    """Path of the deliveries in ``folder`` that match ``pattern``: Parquet files, or folders of them."""
    path = f"{folder.rstrip('/')}/{pattern}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if any(x in pattern for x in "*?[{") or place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(place):
        return path
    # A file stream accepts the path of a single file only if it is a glob.
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def landing_stream(
    spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream of the Parquet files that ``landing_path`` finds."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(landing_path(spark, folder, pattern))


def stream_home(spark: SparkSession, job: str, folder: str, pattern: str, layout: str = "") -> str:
    """Shared folder of one job over one source: checkpoint, state and tables.

    Keyed by the source and by the job's storage layout (for example its bucket
    count), so the same job over another landing folder, or with another layout,
    starts fresh, while a rerun over the same folder and layout resumes from its
    checkpoint.
    """
    return shared_path(spark, "streams", job, source_key(folder.rstrip("/"), pattern, layout))


def run_available(writer, checkpoint: str) -> None:
    """Process every delivery available now, in as many micro-batches as needed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def merge_latest(
    batch: DataFrame,
    state: SwitchedTables,
    store: str,
    key: str | Sequence[str],
    order: Sequence[str],
    partition: Column,
    then: Callable[[DataFrame, list[str]], None] | None = None,
) -> None:
    """Merge a micro-batch into the keyed table ``store``, keeping the latest row per key.

    ``partition`` assigns every row to a partition (rows of one key must share it).
    Only the partitions the batch touches are read, merged and rewritten.  ``then``
    receives their merged rows (with column ``part``) and their names, to write
    further tables before all are switched at once.
    """
    incoming = batch.withColumn("part", partition)
    # Distinct partition values of one micro-batch: bounded by the partition count.
    touched = [r[0] for r in incoming.select(F.col("part").cast("string")).distinct().collect()]
    if not touched:
        return
    current = state.read(store, touched)
    combined = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    merged = state.write(store, latest_per_key(combined, [key] if isinstance(key, str) else list(key), order), touched)
    if then is not None:
        then(merged, touched)
    state.switch()
