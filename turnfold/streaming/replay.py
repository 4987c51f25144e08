"""Replay a stored table through a streaming job to backfill a new live table or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnfold.functions.columns import ColumnOrName
from turnfold.operators.batches import split_in_order
from turnfold.streaming.feed import Feed
from turnfold.workspace import create_scratch_folder

StreamJob = Callable[[SparkSession, Feed, str], None]


def replay(
    df: DataFrame,
    order_col: ColumnOrName,
    id_col: str,
    job: StreamJob,
    output_path: str,
    num_batches: int = 3,
) -> None:
    """Write the rows as ordered batches of files. The job stops after each batch and resumes from its checkpoint."""
    spark = df.sparkSession
    feed = Feed(
        create_scratch_folder(spark, "inbox"),
        create_scratch_folder(spark, "checkpoint"),
    )
    for batch_df in split_in_order(df, order_col, id_col, num_batches):
        batch_df.write.mode("append").parquet(feed.source)
        job(spark, feed, output_path)
