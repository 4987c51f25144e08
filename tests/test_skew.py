"""Tests that skew-aware operators match native Spark results and distribute skewed groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tests.support.compare import assert_tables_equal
from tests.support.rows import records
from tests.support.session import get_physical_plan
from turnfold.operators import skew
from turnfold.operators.figures import (
    summarize_blocks,
    entry_count,
    least,
    row_count,
    summarize,
    tally,
    tally_summaries,
)
from turnfold.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    salted_join,
)
from turnfold.operators.ranking import with_row_number, top_n_per_group
from turnfold.operators.timeline import (
    Timeline,
    first_non_null,
    following,
    group_total,
    last_non_null,
    position,
    previous_value,
    running_total,
)
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import setting


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows have key 0, a third duplicate one row, and values are mostly null."""
    rng = random.Random(3)
    unique_rows = [
        (
            0 if row_id % 2 else rng.randrange(1, 150),
            rng.randrange(40),
            row_id,
            rng.choice([row_id] + [None] * 40),
        )
        for row_id in range(-600, 600)
    ]
    schema = build_schema(key=BIGINT, time=BIGINT, row_id=BIGINT, value=BIGINT)
    return create_local_df(
        spark, rng.sample(unique_rows + unique_rows[:1] * 600, 1800), schema
    )


def test_sliced_timeline_matches_native_window_functions(rows, tiny_slices):
    ordered_window = Window.partitionBy("key").orderBy("time", "row_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_columns = {
        "last": last("value", True).over(ordered_window),
        "first": first("value", True).over(unbounded_window),
        "before": lag("value").over(ordered_window),
        "after": lead("value").over(ordered_window),
        "seq": F.count("*").over(ordered_window),
        "so_far": F.sum(zeroifnull("value")).over(ordered_window),
        "total": F.sum(zeroifnull("value")).over(unbounded_window),
    }
    timeline = (
        Timeline.of(rows, ["key"], ["time", "row_id"])
        .add(
            last=last_non_null("value"),
            first=first_non_null("value"),
            before=previous_value("value"),
            after=following("value"),
        )
        .add(seq=position(), so_far=running_total("value"), total=group_total("value"))
    )
    assert_tables_equal(timeline.rows(), rows.distinct().withColumns(expected_columns))


def test_lag_works_across_slices_emptied_by_filter(rows, tiny_slices):
    filtered_timeline = (
        Timeline.of(rows, ["key"], ["row_id"])
        .where(isnotnull("value"))
        .add(before=previous_value("value"))
    )
    expected_lag = lag("value").over(Window.partitionBy("key").orderBy("row_id"))
    assert_tables_equal(
        filtered_timeline.rows(),
        rows.dropna().distinct().withColumn("before", expected_lag),
    )


def test_slice_size_is_bounded_for_skewed_groups(rows, tiny_slices):
    slice_counts_df = (
        Timeline.of(rows, ["key"], ["time", "row_id"])
        .unshuffled.groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 40


def test_slice_size_grows_to_stay_within_max_slices(rows, tiny_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 8)
    assert 2 <= skew.compute_slice_boundaries(rows, ["key"], ["row_id"]).most <= 4
    skewed_group_df = (
        Timeline.of(rows, ["key"], ["row_id"])
        .add(seq=position())
        .rows()
        .where("key = 0")
    )
    assert records(skewed_group_df, "seq", "row_id") == list(
        enumerate(range(-599, 600, 2), 1)
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, rows):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked_df = with_row_number(rows.distinct(), [desc("row_id")])
    assert len(ranked_df.inputFiles()) == 8
    assert records(ranked_df, "position", "row_id") == list(
        enumerate(range(599, -601, -1), 1)
    )


def test_uniform_groups_are_not_sliced(spark, tiny_slices):
    uniform_df = spark.range(2000).selectExpr("id % 200 AS key", "id")
    assert skew.compute_slice_boundaries(uniform_df, ["key"], ["id"]) is None
    assert skew.find_skewed_groups(uniform_df, ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_native_join(spark, rows, tiny_slices, how):
    with_nulls_df = rows.union(rows.limit(100).withColumn("key", lit(None)))
    lookup_df = spark.range(0, 150, 3).selectExpr(
        "int(id) AS key", "explode(array('a', 'b')) AS label"
    )
    assert_tables_equal(
        salted_join(with_nulls_df, lookup_df, ["key"], how),
        with_nulls_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_skewed_key_across_tasks(spark, tiny_slices):
    skewed_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = (
            salted_join(skewed_df, lookup_df, ["key"])
            .select("key", spark_partition_id().alias("task"))
            .collect()
        )
    assert len({row.task for row in joined if row.key == 0}) >= 4


def test_skew_is_detected_in_highly_compressed_duplicates(spark, tmp_path):
    spark.range(3_000_000).selectExpr("'same' AS key").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "copies").iterdir()) < 100_000
    )
    assert not skew.fits_one_task(duplicates_df)
    assert skew.find_skewed_groups(duplicates_df, ["key"]).count() == 1


def test_broadcast_threshold_uses_uncompressed_size(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('a', 1000), NULL)) AS nested", "map(1, 2) AS pairs"
    )
    with setting(spark, BROADCAST_BYTES_SETTING, "10000"):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.limit(8)) and fits_broadcast(df.limit(0))


def test_tally_counts_distinct_entries(rows):
    entries_df = rows.withColumn(
        "row_id", expr("if(row_id % 2 = 0, row_id, row_id * 9007199254740993)")
    )
    aggregates = {
        "entries": entry_count(),
        "odd": entry_count(col("value") % 2 != 0),
        "rows": row_count(),
    }
    expected_df = entries_df.groupBy("key").agg(
        expr("count(DISTINCT row_id) AS entries"),
        expr("count(DISTINCT row_id) FILTER (WHERE value % 2 != 0) AS odd"),
        F.count("*").alias("rows"),
    )
    assert_tables_equal(tally(entries_df, ["key"], **aggregates), expected_df)


def test_merging_overlapping_summaries_matches_direct_aggregation(rows):
    aggregates = {"entries": entry_count(), "first": least("time")}
    early_df, late_df = (
        summarize_blocks(rows.where(predicate), ["key"], **aggregates)
        for predicate in ("time < 30", "time > 10")
    )
    assert_tables_equal(
        tally_summaries(early_df.union(late_df), ["key"], **aggregates),
        tally(rows, ["key"], **aggregates),
    )


def test_summarize_rejects_entry_count(rows):
    with pytest.raises(ValueError, match="tally"):
        summarize(rows, ["key"], entries=entry_count())


@pytest.mark.parametrize("count", [3, 5000])
def test_top_n_applies_partial_limit_before_final_shuffle(rows, count):
    top_df = top_n_per_group(rows.distinct(), ["key"], [desc("row_id")], count)
    assert [
        row_id for _, row_id in records(top_df.where("key = 0"), "position", "row_id")
    ][:3] == [599, 597, 595]
    assert "Partial" in get_physical_plan(top_df) or "_part" in get_physical_plan(
        top_df
    )
