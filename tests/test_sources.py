"""Test read/write round trips for files and the relational store."""

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from airseries.functions.parsing import empty_to_null
from airseries.operators import stations
from airseries.sources import archive, files, lookup, scratch, snapshot
from tests import odd_network
from tests.compare import assert_same_rows
from tests.frames import column, table
from tests.odd_network import make_archive_row


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    rows = odd_network.tables()["archive_rows"]
    return odd_network.write_archive(rows, tmp_path_factory.mktemp("archive"))


def test_archive_round_trip_preserves_rows(spark, odd, root):
    source_df = snapshot.archive_rows(spark, odd)
    normalized_cols = {
        name: empty_to_null(col(name))
        for name, dtype in source_df.dtypes
        if dtype == "string"
    }
    assert_same_rows(
        archive.read_archive(spark, root), source_df.withColumns(normalized_cols)
    )


def test_read_archive_prunes_files_by_station_and_year(spark, tmp_path):
    rows = [
        make_archive_row(s, "2025-03-01 00:00", "5", year=y)
        for s in (1, 2)
        for y in (2024, 2025)
    ]
    archive_dir = odd_network.write_archive(rows, tmp_path)
    for path in tmp_path.rglob("*.csv.gz"):
        if path.name != "location-1-20250301.csv.gz":
            # Corrupt the file so that any job that opens it fails.
            path.write_bytes(b"not gzip")
    assert column(
        archive.read_archive(spark, archive_dir, [1, 77], 2025), "value", ["day"]
    ) == ["5"]
    assert archive.read_archive(spark, archive_dir, [77]).count() == 0


def test_read_day_skips_files_for_other_days(spark, tmp_path):
    rows = [
        make_archive_row(1, "2025-03-01 00:00", day, day=day) for day in ("01", "02")
    ]
    archive_dir = odd_network.write_archive(rows, tmp_path)
    # Corrupt the file so that any job that opens it fails.
    next(tmp_path.rglob("*01.csv.gz")).write_bytes(b"not gzip")
    assert column(
        archive.read_day(spark, archive_dir, date(2025, 3, 2)), "value", ["day"]
    ) == ["02"]


def test_file_listing_is_pruned_by_year_and_month(spark, tmp_path):
    rows = [
        make_archive_row(1, "2025-03-01 00:00", "5", year=year) for year in (2024, 2025)
    ]
    archive_dir = odd_network.write_archive(
        [*rows, rows[1] | {"month": "04"}], tmp_path
    )
    assert len(archive.read_archive(spark, archive_dir, year=2025).inputFiles()) == 2
    assert len(archive.read_day(spark, archive_dir, date(2025, 4, 1)).inputFiles()) == 1
    assert archive.read_archive(spark, archive_dir, year=2023).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        archive.read_archive(spark, f"{archive_dir}/misspelt", year=2025)


def test_lookup_is_one_json_object_in_numeric_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "64")
    names = [*odd_network.EDGE_CASE_NAMES, "}", "ends,", "a b\r", "é"]
    entries = [(7**power - 5, name) for power, name in enumerate(names)]
    path = tmp_path / "stations.json"
    for rows in (entries, entries[:1], []):
        lookup.write_lookup(
            spark.createDataFrame(rows[::-1], "id bigint, name string"), str(path)
        )
        assert list(json.loads(path.read_bytes()).items()) == [
            (str(i), n) for i, n in rows
        ]
        actual = lookup.read_lookup(spark, str(path)).orderBy("position").collect()
        assert actual == [(*entry, position) for position, entry in enumerate(rows, 1)]


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "stations.json"
    path.write_text("{}")
    with pytest.raises(Py4JJavaError):
        files.concatenate(spark, [str(tmp_path / "lost part")], str(path), "{", "}")
    assert path.read_text() == "{}"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch.new_scratch_path(spark, "a")
    second = scratch.new_scratch_path(spark, "a")
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "a")


def test_partition_columns_are_parsed_from_path_without_partition_discovery(
    spark, tmp_path
):
    rows = [make_archive_row(4, "2025-03-01 00:00", "5")]
    archive_df = archive.read_archive(
        spark, odd_network.write_archive(rows, tmp_path / "year=1999")
    )
    assert archive_df.select("locationid", "year", "month", "day").collect() == [
        (4, 2025, "03", "01")
    ]
    scan = archive_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    assert scan.relation().partitionSchema().isEmpty()


def test_archive_listing_skips_block_locations(spark, root):
    plan = archive.read_archive(spark, root)._jdf.queryExecution().optimizedPlan()
    file_status = plan.collectLeaves().head().relation().location().allFiles().head()
    assert file_status.getClass().getSimpleName() != "LocatedFileStatus"
