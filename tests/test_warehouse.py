from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import input_file_name

from airseries.sources import files
from airseries.sources.warehouse import ConcurrentWriteError, Layout
from tests.odd_network import timestamp_at_hour

NOTES = Layout("notes", "id bigint, text string")
LATEST_NOTES = replace(NOTES, key=("id",))
EVENTS = Layout("events", "id bigint, ts timestamp", time_column="ts")


def write(table, rows, label=None, based_on=None):
    return table.write(
        table.spark.createDataFrame(rows, table.layout.schema), label, based_on
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_labeled_writes_are_idempotent(warehouse):
    notes = warehouse.table(NOTES)
    assert collect_sorted_rows(notes.read()) == []
    write(notes, [(1, "a")], "first")
    write(notes, [(2, "b")], "first")
    write(notes, [(1, "a")])
    assert (notes.version(), collect_sorted_rows(notes.read())) == (
        2,
        [(1, "a"), (1, "a")],
    )
    with pytest.raises(ValueError, match="label"):
        write(notes, [], "../elsewhere")


def test_upsert_replaces_all_rows_with_matching_keys(warehouse):
    notes = warehouse.table(LATEST_NOTES)
    write(notes, [(1, "a"), (1, "b"), (2, "c")], "first")
    snapshot_df = notes.read()
    write(notes, [(1, "d"), (3, "e")])
    assert collect_sorted_rows(notes.read()) == [(1, "d"), (2, "c"), (3, "e")]
    assert collect_sorted_rows(notes.read(after=1)) == [(1, "d"), (3, "e")]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(notes.read_batch("first"))
        == [(1, "a"), (1, "b"), (2, "c")]
    )


def test_reads_skip_batches_before_last_carry_forward(warehouse, tmp_path):
    notes = warehouse.table(replace(LATEST_NOTES, carry_every=2))
    for label, rows in enumerate(
        [[(1, "a"), (2, "b")], [(3, "c")], [(2, "d")], [(4, "e")]], 1
    ):
        write(notes, rows, str(label))
    for path in tmp_path.rglob("batch=*-[12]/*.parquet"):
        # Corrupt the file so that any job that opens it fails.
        path.write_bytes(b"not parquet")
    assert collect_sorted_rows(notes.read()) == [(1, "a"), (2, "d"), (3, "c"), (4, "e")]
    assert collect_sorted_rows(notes.read(after=1, until=3)) == [(2, "d"), (3, "c")]
    assert collect_sorted_rows(notes.read_batch("3")) == [(2, "d")]


def test_write_interrupted_before_rename_commits_no_rows(warehouse, monkeypatch):
    def fail_rename(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", fail_rename)
        write(warehouse.table(NOTES), [(1, "a")], "first")
    notes = warehouse.table(NOTES)
    assert collect_sorted_rows(notes.read()) == []
    write(notes, [(1, "a")], "first")
    assert collect_sorted_rows(notes.read()) == [(1, "a")]


def test_write_based_on_stale_version_is_rejected(warehouse):
    notes = warehouse.table(NOTES)
    write(notes, [(1, "a")], based_on=0)
    with pytest.raises(ConcurrentWriteError):
        write(notes, [(1, "b")], based_on=0)
    assert collect_sorted_rows(notes.read()) == [(1, "a")]


def test_table_name_cannot_map_to_two_locations(warehouse):
    warehouse_with_spaces = replace(warehouse, root=f"{warehouse.root} with spaces")
    warehouse_with_spaces.table(NOTES)
    replace(warehouse_with_spaces, root=f"file://{warehouse_with_spaces.root}/").table(
        NOTES
    )
    with pytest.raises(ValueError, match="another database name"):
        warehouse.table(NOTES)


def test_other_catalogs_discover_batches_with_special_partition_values(warehouse):
    layout = replace(NOTES, partitions=("text",))
    rows = list(enumerate(["01", None, "it's", "a/b=c\\d", "50% {x}"]))
    notes = warehouse.table(layout)
    opened_before_write = replace(
        warehouse, database=f"{warehouse.database}_before"
    ).table(layout)
    write(notes, rows)
    opened_after_write = replace(
        warehouse, database=f"{warehouse.database}_after"
    ).table(layout)
    assert [
        collect_sorted_rows(table.read())
        for table in (notes, opened_before_write, opened_after_write)
    ] == [rows] * 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(("key", "ids"), [(("id", "ts"), [1]), ((), [1, 2])])
def test_read_near_prunes_month_partitions(
    warehouse, tmp_path, configure, broadcast_limit, key, ids
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    events = warehouse.table(replace(EVENTS, key=key))
    write(
        events,
        [
            (1, timestamp_at_hour(0)),
            (2, timestamp_at_hour(0)),
            (1, timestamp_at_hour(-1)),
            (3, None),
        ],
    )
    (february_file,) = tmp_path.rglob("utc_month=202502/*.parquet")
    # Corrupt the file so that any job that opens it fails.
    february_file.write_bytes(b"not parquet")

    lookup_df = warehouse.spark.createDataFrame(
        [(1, timestamp_at_hour(0)), (1, timestamp_at_hour(5))], EVENTS.schema
    )
    assert sorted(row.id for row in events.read_near(lookup_df).collect()) == ids


def get_input_files(table):
    return {row[0] for row in table.read().select(input_file_name()).collect()}


def test_compaction_merges_files_and_preserves_rows_versions_and_labels(warehouse):
    events = warehouse.table(EVENTS)
    for run_id in range(1, 5):
        write(
            events,
            [
                (run_id, timestamp_at_hour(0)),
                (run_id, timestamp_at_hour(-1)),
                (None, None),
            ],
            f"run-{run_id}",
        )
    snapshot_df = events.read()
    expected_rows = Counter(events.read().collect())
    assert len(get_input_files(events)) == 12
    events.compact()
    events.compact()

    reopened = replace(warehouse, database=f"{warehouse.database}_other").table(EVENTS)
    for table in (events, reopened):
        write(table, [(9, timestamp_at_hour(0))], "run-2")
        assert (
            Counter(table.read().collect()) == expected_rows
            and len(get_input_files(table)) == 3
        )
        assert table.labels() == [f"run-{run_id}" for run_id in range(1, 5)]
        assert {row.id for row in table.read(after=1, until=3).collect()} == {
            2,
            3,
            None,
        }
    assert Counter(snapshot_df.collect()) == expected_rows


def test_incremental_compaction_rewrites_only_modified_month_partitions(warehouse):
    events = warehouse.table(EVENTS)
    write(events, [(1, timestamp_at_hour(-1)), (2, timestamp_at_hour(0))])
    events.compact()
    files_before = get_input_files(events)
    write(events, [(3, timestamp_at_hour(1))])
    write(events, [])
    assert len(get_input_files(events)) == 3
    events.compact()
    (unchanged_file,) = get_input_files(events) & files_before
    assert "202502" in unchanged_file and len(get_input_files(events)) == 2
    assert sorted(row.id for row in events.read().collect()) == [1, 2, 3]


@pytest.mark.parametrize("carry_every", [None, 3])
def test_keyed_table_supports_upserts_after_compaction(warehouse, carry_every):
    notes = warehouse.table(replace(LATEST_NOTES, carry_every=carry_every))
    write(notes, [(1, "a"), (2, "b")])
    write(notes, [(2, "c")], "second")
    notes.compact()
    assert collect_sorted_rows(notes.read()) == [(1, "a"), (2, "c")]
    assert collect_sorted_rows(notes.read_batch("second")) == [(2, "c")]
    write(notes, [(3, "d")])
    write(notes, [(1, "e")])
    assert collect_sorted_rows(notes.read()) == [(1, "e"), (2, "c"), (3, "d")]


def test_table_auto_compacts_at_configured_interval(warehouse):
    notes = warehouse.table(replace(NOTES, partitions=("text",), compact_every=3))
    rows = [(note_id, "it's/50%") for note_id in range(7)]
    for row in rows:
        write(notes, [row])
    assert (
        collect_sorted_rows(notes.read()) == rows and len(get_input_files(notes)) == 2
    )


def test_interrupted_compaction_leaves_table_unchanged(warehouse, monkeypatch):
    def fail_rename(*_):
        raise OSError("stopped")

    notes = warehouse.table(NOTES)
    write(notes, [(1, "a")])
    write(notes, [(1, "a")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", fail_rename)
        notes.compact()
    assert collect_sorted_rows(warehouse.table(NOTES).read()) == [(1, "a")] * 2
    notes.compact()
    assert collect_sorted_rows(notes.read()) == [(1, "a")] * 2
