"""Maintain one current profile per customer. Late-arriving entries never overwrite newer values.

Every aggregate is a min or max, so duplicate entries do not affect the result and a plain streaming aggregation with
one state row per customer is enough. State is never evicted, so it is stored off-heap in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from turnfold.functions.ordering import with_sort_key
from turnfold.functions.text import empty_to_null
from turnfold.schema import BIGINT, INSTANT, TEXT, build_schema
from turnfold.sources.keyed_table import KeyedTable
from turnfold.sources.logs import extract_log_entries
from turnfold.streaming.feed import Feed
from turnfold.workspace import setting

PROFILE_FIELDS = ("curp", "sucursal", "estado")

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_NUM_SHARDS = 8
_SCHEMA = build_schema(
    *build_schema(clavecliente=TEXT, first_seen=INSTANT, last_seen=INSTANT),
    *PROFILE_FIELDS,
    shard=BIGINT,
)


def maintain_profiles(spark: SparkSession, feed: Feed, output: str) -> None:
    """Upsert the profile of each customer that appears in a micro-batch."""
    table = _table(output)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            updates_df.withColumn("shard", pmod(xxhash64("clavecliente"), _NUM_SHARDS)),
            batch_id,
        )
        if feed.is_compaction_due(batch_id):
            table.compact(spark, batch_id)

    profiles_df = (
        extract_log_entries(feed.read(spark))
        .where("clavecliente != ''")
        .groupBy("clavecliente")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *[
                F.max(with_sort_key(empty_to_null(field)))["value"].alias(field)
                for field in PROFILE_FIELDS
            ],
        )
    )
    with setting(
        spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    ):
        feed.run(profiles_df, process_batch, mode="update")


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    return _table(output).read(spark).drop("shard")


def _table(output: str) -> KeyedTable:
    return KeyedTable(output, _SCHEMA, keys=["clavecliente"], by="shard")
