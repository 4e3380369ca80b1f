"""Structured Streaming jobs over the catalog's append-only tables.

Every job reads Parquet files as a stream, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` keyed by the micro-batch id. A batch
that is replayed after a failure rewrites exactly the output it wrote before,
so restarts never lose or double-apply rows.

Counting jobs keep no streaming state at all: each micro-batch writes its own
partial aggregate to ``out/batch=<id>``, and the reader adds the partials up.
Aggregates that are sums and counts combine exactly this way, and a batch's
write costs only its own rows, not the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.holdings import HoldingsTable


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files under ``folder``, which may be a pattern, as a stream in file order."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchPartials:
    """Per-batch partial results under ``path/batch=<id>``; replays overwrite their own batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        from pyarrow import fs

        from ..sources.storage import filesystem as open_filesystem

        filesystem, base = open_filesystem(self.path)
        if filesystem.get_file_info(base).type == fs.FileType.NotFound:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(full).parquet(self.path).drop("batch")


def _start(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def release_counts_stream(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Sets released per year, kept up to date from a stream of set rows."""
    spark = stream.sparkSession
    partials = BatchPartials(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.write(batch.groupBy("year").agg(F.count("year").alias("n")), batch_id)

    run_to_end(_start(stream.select("year"), handle, checkpoint))
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("n", T.LongType())])
    return partials.read(schema).groupBy("year").agg(F.sum("n").cast("bigint").alias("SetsReleased"))


def part_frequency_stream(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running pieces per part over a stream of inventory lines."""
    spark = stream.sparkSession
    partials = BatchPartials(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.write(batch.groupBy("part_num").agg(F.sum("quantity").cast("bigint").alias("q")), batch_id)

    run_to_end(_start(stream.select("part_num", "quantity"), handle, checkpoint))
    schema = T.StructType([T.StructField("part_num", T.StringType()), T.StructField("q", T.LongType())])
    return partials.read(schema).groupBy(F.col("part_num").alias("Part")).agg(
        F.sum("q").cast("bigint").alias("Frequency")
    )


def _deduplicated(stream: DataFrame) -> DataFrame:
    """Drop re-deliveries of a change (copies share ``change_id``).

    Arrival order is not assumed, so no watermark may drop a row: the state
    keeps every ``change_id`` seen. On a large deployment that state belongs
    in the RocksDB state store, which keeps it on local disk.
    """
    return stream.dropDuplicates(["change_id"])


def list_changes_per_day_stream(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Distinct changes per list and UTC day of ``changed_at``; late changes still
    count in their own day, none are dropped."""
    spark = stream.sparkSession
    partials = BatchPartials(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy(F.window("changed_at", "1 day").alias("w"), "list_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        partials.write(
            per_day.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "list_id", "n"),
            batch_id,
        )

    deduped = _deduplicated(stream.select("change_id", "list_id", "changed_at"))
    run_to_end(_start(deduped, handle, checkpoint))
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
            T.StructField("list_id", T.LongType()), T.StructField("n", T.LongType()),
        ]
    )
    return partials.read(schema).groupBy("window_start", "window_end", "list_id").agg(
        F.sum("n").cast("bigint").alias("changes")
    )


def list_changes_watermarked(stream: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly change counts per list with a lateness bound on ``changed_at``.

    Windows are emitted once, when the watermark passes their end; a change
    arriving after its window closed is dropped, and windows still open when
    the stream ends are not reported.
    """
    spark = stream.sparkSession
    partials = BatchPartials(spark, out)
    # one watermark, on changed_at, bounds both the re-delivery state and the windows
    deduped = (
        stream.select("change_id", "list_id", "changed_at")
        .withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["change_id"])
    )
    counted = (
        deduped.groupBy(F.window("changed_at", "1 hour").alias("w"), "list_id")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "list_id", "changes")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.write(batch, batch_id)

    run_to_end(_start(counted, handle, checkpoint, "append"))
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
            T.StructField("list_id", T.LongType()), T.StructField("changes", T.LongType()),
        ]
    )
    return partials.read(schema)


def collection_holdings_stream(
    stream: DataFrame, table_path: str, checkpoint: str, quarantine: str, compact_every: int = 16
) -> DataFrame:
    """Apply the change stream to the holdings table, batch by batch.

    Each batch writes only its own winners under its batch id (a replay rewrites
    the same folder); every ``compact_every`` batches a full snapshot is written.
    """
    spark = stream.sparkSession
    table = HoldingsTable(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(
            batch, batch_id, quarantine_path=f"{quarantine.rstrip('/')}/batch={batch_id}", compact_every=compact_every
        )

    run_to_end(_start(stream, handle, checkpoint))
    return table.read()
