"""Test physical plan properties that determine how queries scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from airseries.cli import discover_queries
from airseries.operators import hourly, partitioning, profiling, quantiles
from airseries.plans import dry_runs, series
from airseries.sources import snapshot

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ != dry_runs.__name__
}


def get_physical_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_on_large_data(configure):
    """Disable the automatic broadcast joins and partition coalescing that small data triggers."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_unscalable_operators(spark, small, name):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](spark, small))
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
    # The only global aggregation shuffles just one partial row per task to its final stage.
    assert ("SinglePartition" in plan) == (name == "column_profile")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    serving_plan = get_physical_plan(series.forecast_ready_series(spark, small))
    assert (
        "LessThanOrEqual(pm25_value,500.0)" in serving_plan
        and "raw_json" not in serving_plan
    )
    training_plan = get_physical_plan(series.training_series(spark, small))
    assert "EqualTo(parameter,pm25)" in training_plan and "units" not in training_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("forecast_ready_series", 2), ("adf_stationarity", 2), ("fit_mean_model", 3)],
)
def test_series_transforms_share_one_shuffle_by_station(spark, small, name, shuffles):
    assert (
        get_physical_plan(READ_ONLY_QUERIES[name](spark, small)).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "numeric_summary",
        "value_box_stats",
        "exceedance_summary",
        "mean_model_summary",
        "empirical_band_forecast",
        "holdout_scorecard",
    ],
)
def test_plan_scans_measurements_once(spark, small, name):
    df = READ_ONLY_QUERIES[name](spark, small)
    df.collect()
    assert (
        len(re.findall(r"FileScan parquet \[\S*parameter", get_physical_plan(df))) == 1
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_hot_station_does_not_skew_hourly_partitions(spark):
    readings_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 101) AS location_id",
        "timestamp_seconds(id) AS captured_at_utc",
        "10d AS pm25_value",
    )
    assert get_max_partition_fraction(hourly.build_serving_series(readings_df)) < 0.25


def test_gap_before_outlier_timestamp_is_expanded_across_partitions(spark):
    observed_df = spark.range(2).selectExpr(
        "1L AS location_id",
        "timestamp_seconds(id * 3600 * 1000001) AS ts",
        "1L AS n",
        "9d AS value",
    )
    missing_df = hourly.missing_hours(observed_df)
    assert dict(missing_df.groupBy("repaired").count().collect()) == {
        True: 9,
        False: 999_991,
    }
    assert get_max_partition_fraction(missing_df) < 0.25


@pytest.mark.usefixtures("as_on_large_data")
def test_high_cardinality_group_is_ranked_and_joined_without_skew(spark):
    values_df = spark.range(50_000).selectExpr(
        "id DIV 50000 AS location_id", "id / 100 AS value"
    )
    counts_df = quantiles.value_counts(values_df, ["location_id"])
    assert (
        get_max_partition_fraction(quantiles.rank_values(counts_df, ["location_id"]))
        < 0.25
    )
    groups_df = spark.range(1).toDF("location_id")
    assert (
        get_max_partition_fraction(
            partitioning.join_salted(values_df, groups_df, ["location_id"], "value")
        )
        < 0.3
    )


def test_station_and_batch_time_range_filters_are_pushed_down(spark, small, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    with snapshot.only_stations([7, 9]):
        assert "In(location_id, [7,9])" in get_physical_plan(
            series.forecast_ready_series(spark, small)
        )
    batch_df = spark.range(2).selectExpr("timestamp_seconds(id) AS captured_at_utc")
    filtered_df = partitioning.filter_to_batch_time_range(
        snapshot.readings(spark, small), batch_df, "captured_at_utc"
    )
    assert "LessThanOrEqual(captured_at_utc" in get_physical_plan(filtered_df)
    assert "In(location_id" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.usefixtures("as_on_large_data")
def test_find_common_keys_is_exact_and_avoids_hot_key_skew(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    stored_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    common_keys_df = partitioning.find_common_keys(
        stored_df, spark.range(-50, 900), ["id"]
    )
    assert sorted(row.id for row in common_keys_df.collect()) == [
        i for i in range(900) if i % 3 or not i
    ]
    assert get_max_partition_fraction(common_keys_df) < 0.25


def test_bulk_aggregation_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_TASK_BYTES", 10_000)
    spark.range(100_000).selectExpr(
        "id % 500 AS location_id",
        "timestamp_seconds(id * 9) AS captured_at_utc",
        "7d AS pm25_value",
    ).write.parquet(path := str(tmp_path / "readings"))
    readings_df = spark.read.parquet(path)
    hourly_df = hourly.aggregate_serving_hourly_bulk(readings_df)
    assert get_max_partition_fraction(hourly_df) < 0.07
    assert sorted(hourly_df.collect()) == sorted(
        hourly.served_hours(readings_df).collect()
    )


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    batch_df = spark.range(-50, 900).select(col("id").cast("int"))
    candidate_ids = {
        row.id
        for row in partitioning.prefilter_by_batch_keys(
            spark.range(90_000), batch_df, ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(900)) and len(candidate_ids) < 950


def test_interval_count_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_TASK_BYTES", 10_000)
    spark.range(100_000).selectExpr(
        "id % 2 AS location_id", "timestamp_seconds(id * 450 - 1000000) AS ts"
    ).write.parquet(path := str(tmp_path / "series"))
    counts_df = profiling.count_reading_intervals(spark.read.parquet(path))
    scan_stage_plan = get_physical_plan(counts_df).rpartition("Exchange")[2]
    assert "Aggregate" not in scan_stage_plan
    assert int(re.search(r", (\d+)\)", scan_stage_plan)[1]) > 30
    assert sorted(counts_df.collect()) == [(0, 900, 49_999), (1, 900, 49_999)]
