"""Tests for table storage, scratch stores and CSV I/O."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnull, lit, raise_error

from holdfast import Store
from holdfast.plans.loading import load_csv_exports
from holdfast.sources.csv_files import write_csv
from holdfast.sources.exports import EVENTS, FEEDS, SCHEMAS, USAGE, read_export
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.scratch import create_scratch_store, temporary_store
from holdfast.sources.store import MissingTableError
from tests.support import (
    list_data_files,
    make_export_df,
    count_rows_added,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "part int, name string, value int")


@pytest.fixture
def table(spark, store):
    keyed_table = KeyedTable(store, "keyed", ["part", "name"], partition_by="part")
    keyed_table.create(
        make_df(spark, (1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4), (3, "b", 5))
    )
    return keyed_table


def test_empty_partitioned_table_preserves_schema(spark, store):
    assert (
        store.write("empty", make_df(spark), partition_by="part").dtypes
        == make_df(spark).dtypes
    )


def test_failed_write_preserves_existing_table(spark, store, tmp_path):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken"):
        store.write("numbers", spark.range(5).filter(isnull(raise_error("broken"))))
    assert store.read("numbers").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


def test_overwrite_deletes_only_versions_from_same_run(spark, store, tmp_path):
    Store(spark, tmp_path).write("numbers", spark.range(1))
    for _ in range(2):
        store.write("numbers", store.read("numbers").union(spark.range(1)))
    assert store.read("numbers").count() == 3
    assert [
        Store(spark, backup_dir).read("numbers").count()
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [1]


def test_bucket_count_scales_with_table_size(spark, store, tmp_path):
    table = KeyedTable(store, "numbers", ["id"])
    for num_rows, expected_buckets in ((100, 1), (2000, 20)):
        table.create(spark.range(num_rows), bucket_bytes=800)
        assert store.notes("numbers")["buckets"] == expected_buckets
    files_before = list_data_files(tmp_path)
    table.upsert(spark.range(2))
    assert count_rows_added(tmp_path, files_before) < 300


def test_failed_first_write_does_not_expose_partial_table(spark, store):
    with pytest.raises(Exception, match="broken"):
        store.write("numbers", spark.range(3).filter(isnull(raise_error("broken"))))
    assert not store.has("numbers")
    with pytest.raises(MissingTableError):
        store.read("numbers")


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.upsert(make_df(spark, (1, "a", 9), (4, "c", 7)))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 9),
        (1, "b", 2),
        (2, "a", 3),
        (3, "a", 4),
        (3, "b", 5),
        (4, "c", 7),
    ]
    assert {
        Path(file).parent.name for file in files_before ^ list_data_files(tmp_path)
    } == {"part=1", "part=4"}


def test_deletes_can_shrink_or_empty_partition(spark, table):
    table.apply(
        make_df(spark), deletions=make_df(spark, (2, "a", None), (3, "a", None))
    )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (1, "b", 2), (3, "b", 5)]


def test_upsert_can_add_column(spark, table):
    table.upsert(make_df(spark, (1, "a", 9)).withColumn("note", lit("new")))
    assert [note for *_, note in collect_sorted_rows(table.read())] == [
        "new",
        None,
        None,
        None,
        None,
    ]


def test_in_place_overwrite_tolerates_task_retries(store, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    doubled_df = table.read().withColumn("value", col("value") * 2)
    store.write_partitions(
        "keyed", doubled_df.mapInArrow(fail_first_attempt, doubled_df.schema), "part"
    )
    assert [value for *_, value in collect_sorted_rows(table.read())] == [
        2,
        4,
        6,
        8,
        10,
    ]


def test_temporary_store_removes_only_its_own_directory(spark):
    other_store_df = create_scratch_store(spark).write("kept", spark.range(2))
    with temporary_store(spark) as scratch:
        scratch.write("numbers", spark.range(2))
        scratch_dir = Path(urlparse(scratch.root).path)
        assert list_data_files(scratch_dir)
    assert not scratch_dir.exists()
    assert other_store_df.count() == 2
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.root.startswith(checkpoint_dir)


def test_scratch_store_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_store(SimpleNamespace(sparkContext=context, conf={}))


def write_csv_texts(csv_dir: Path, **text_by_feed: str) -> str:
    csv_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        if not (csv_dir / f"{feed}.csv").is_dir():
            (csv_dir / f"{feed}.csv").write_text(
                text_by_feed.get(feed, ",".join(SCHEMAS[feed].names) + "\n"), newline=""
            )
    return str(csv_dir)


@pytest.mark.parametrize("files", [1, 20])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, files):
    # Synthetic strings, each covering an edge case for CSV readers or writers.
    texts = [
        "a\r\nb",
        "a\rb",
        "a\nb\n",
        "\r",
        " a ",
        "\t",
        '"',
        '""a',
        "a,b",
        "\\",
        'a\\"',
        "#a",
        "NULL",
        "é😞",
    ]
    texts.append("long " * 15_000)
    rows = [(text, None, None, None, None, None, text) for text in texts] + [
        (None,) * 7
    ] * 2
    events_df = make_export_df(spark, EVENTS, [*rows, ("",) * 7])
    write_csv(
        events_df.coalesce(1) if files == 1 else events_df.repartition(files),
        f"{tmp_path}/csv/{EVENTS}.csv",
    )

    load_csv_exports(spark, write_csv_texts(tmp_path / "csv"), f"{tmp_path}/raw")
    loaded_df = read_export(spark, f"{tmp_path}/raw", EVENTS)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        make_export_df(spark, EVENTS, [*rows, (None,) * 7])
    )


USAGE_HEADER = ",".join(SCHEMAS[USAGE].names)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_loads_csv_with_windows_line_endings(spark, tmp_path, line_breaks):
    csv_dir = write_csv_texts(
        tmp_path / "csv", **{USAGE: f"{USAGE_HEADER}\r\nA,2024-01,,2,3\r\n"}
    )
    load_csv_exports(spark, csv_dir, f"{tmp_path}/raw", line_breaks)
    assert collect_sorted_rows(read_export(spark, f"{tmp_path}/raw", USAGE)) == [
        ("A", "2024-01", None, 2, 3)
    ]


def test_large_unsplittable_csv_loads_with_warning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("holdfast.sources.csv_files.LARGE_FILE_BYTES", 1000)
    csv_dir = write_csv_texts(
        tmp_path / "my csv", **{USAGE: f"{USAGE_HEADER}\n" + "A,2024-01,1,2,3\n" * 100}
    )
    with pytest.warns(UserWarning, match=f"One task must read all of .*{USAGE}.csv"):
        load_csv_exports(spark, csv_dir, f"{tmp_path}/raw")
    assert read_export(spark, f"{tmp_path}/raw", USAGE).count() == 100


# Synthetic CSV files, each malformed in one way.
@pytest.mark.parametrize(
    "broken",
    [
        f"{USAGE_HEADER}\nA,2024-01,12.0,2,3\n",
        f"{USAGE_HEADER}\nA,2024-01,1,2\n",
        f"{USAGE_HEADER}\nA,2024-01,1,2,3,4\n",
        f'{USAGE_HEADER}\n"A"B,2024-01,1,2,3\n',
        "usage_month,customer_id,monthly_logins,active_users,support_tickets\n2024-01,A,1,2,3\n",
    ],
    ids=["decimal", "short", "long", "stray quote", "header"],
)
def test_malformed_csv_fails_load_and_preserves_existing_data(spark, tmp_path, broken):
    valid_dir = write_csv_texts(
        tmp_path / "good", **{USAGE: f"{USAGE_HEADER}\nA,2024-01,1,2,3\n"}
    )
    load_csv_exports(spark, valid_dir, f"{tmp_path}/raw")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv_exports(
            spark,
            write_csv_texts(tmp_path / "bad", **{USAGE: broken}),
            f"{tmp_path}/raw",
        )
    assert collect_sorted_rows(read_export(spark, f"{tmp_path}/raw", USAGE)) == [
        ("A", "2024-01", 1, 2, 3)
    ]
