"""Continuous landing of quote rows with Structured Streaming.

New quote files are read as a stream; every micro-batch goes through the
same landing step as the batch job (``plans.market.land_quotes``): bad rows
are appended to the quarantine table, good rows are merged into the clean
table partitioned by year and month, with the latest fetch winning per (ticker, date).

The merge is a max over (fetched_at, close, volume), which is idempotent and
order free, so the micro-batch that was running when a job stopped can be
replayed from the stream's progress folder without losing or doubling rows,
and rows that arrive weeks late still replace an older fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantspark.session import join_path
from quantspark.sources.sinks import dataset_root
from quantspark.sources.tables import table_path


def start_quote_stream(spark: SparkSession, source: str, out_root: str, progress: str,
                       available_now: bool = True, files_per_batch: int | None = None):
    """Start landing the quote files under ``source`` into ``out_root``.

    ``progress`` is the stream's checkpoint folder (on shared storage); a
    restarted query continues from it.  With ``available_now`` the query
    processes what has landed so far and stops; otherwise it keeps running.
    """
    from quantspark.plans.market import land_quotes

    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_quotes(batch.sparkSession, batch, out_root)

    writer = rows.writeStream.foreachBatch(land).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def stream_clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Land every quote file that has arrived and return the clean table.

    Runs the stream until it has caught up with the files present, then reads
    the clean table; calling it again after more files land continues from
    the saved progress.
    """
    from quantspark.plans.market import read_clean_quotes

    out_root = dataset_root(spark, root)
    progress = join_path(out_root, "_streams", "clean_quotes")
    # A glob matches the table whether it is one file or a folder of files.
    query = start_quote_stream(spark, table_path(root, "quotes") + "*", out_root, progress)
    query.awaitTermination()
    return read_clean_quotes(spark, join_path(out_root, "clean_quotes"))
