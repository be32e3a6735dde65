"""Replay a stored table through a streaming job, for example to backfill historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from chartsweep.sources import files
from chartsweep.sources.scratch import scratch_path, scratch_scope
from chartsweep.streaming.portions import read_file_stream


def replay(
    scan_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Feed a file scan to a streaming job in ``num_batches`` batches, restarting the job for each.

    Rows are hash-partitioned by their row index within their file, so every batch spans the whole
    history and duplicate rows can arrive in different batches.
    """
    spark = scan_df.sparkSession
    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "portions")
        input_dir = scratch_path(spark, "inbox")
        batch_col = pmod(xxhash64("_metadata.row_index"), lit(num_batches))
        scan_df.withColumn("portion", batch_col).write.partitionBy("portion").parquet(
            staging_dir
        )
        files.make_folder(spark, input_dir)
        for batch_id in range(num_batches):
            if not files.exists(spark, f"{staging_dir}/portion={batch_id}"):
                scan_df.limit(0).write.parquet(f"{input_dir}/{batch_id}")
            elif not files.move(
                spark, f"{staging_dir}/portion={batch_id}", f"{input_dir}/{batch_id}"
            ):
                raise OSError(f"Cannot deliver portion {batch_id} to {input_dir}")
            start_query(
                read_file_stream(spark, input_dir, scan_df.schema)
            ).awaitTermination()
