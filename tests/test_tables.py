from __future__ import annotations

import re
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from panelhouse.operators.panels import widen
from panelhouse.operators.skew import materialize_and_count
from panelhouse.periods import year_span
from panelhouse.sources.buckets import BucketSpec, bucket_count
from panelhouse.sources.files import StorageDirectory
from panelhouse.sources.tables import TableNotFoundError, SchemaMismatchError, Table
from tests.building import day, make_df
from tests.comparing import collect_sorted_rows
from tests.stopping import corrupt_partitions, stop_at
from tests.watching import count_jobs, get_physical_plan, get_pushed_filters

DDL = "base_dt date, sym_cd string, volume bigint"
KEY = ["base_dt", "sym_cd"]
OLD, NEW = day("2023-12-28"), day("2024-01-02")
ROWS = [
    (OLD, "000010", 5),
    (OLD, "000020", None),
    (NEW, "000010", 0),
    (NEW, "000020", None),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    daily_table = Table(
        spark, str(tmp_path / "data" / "my store" / "daily"), "base_dt", ["sym_cd"]
    )
    daily_table.overwrite(make_df(spark, DDL, ROWS))
    return daily_table


def test_read_selects_columns_and_filters_on_any_column(table):
    assert collect_sorted_rows(table.read()) == ROWS
    assert collect_sorted_rows(
        table.read(["sym_cd", "base_dt"], where="volume > 0")
    ) == [("000010", OLD)]
    assert collect_sorted_rows(
        table.read("volume", where=col("sym_cd") == "000010")
    ) == [(0,), (5,)]


def test_span_prunes_partitions_on_read_and_delete(table):
    assert corrupt_partitions(table, before="2024-01")
    assert collect_sorted_rows(table.read(span=year_span(2024))) == ROWS[2:]
    table.delete("true", year_span(2024))
    assert table.months() == [day("2023-12-01")]


@pytest.mark.parametrize(
    ("where", "pushed"),
    [
        ("base_dt >= '2024-01-02'", "GreaterThanOrEqual(base_dt,2024-01-02)"),
        ("sym_cd LIKE '0%' AND year(base_dt) = 2024", "StringStartsWith(sym_cd,0)"),
        (
            "base_dt IN (DATE'2024-01-02', DATE'2024-05-01')",
            "In(base_dt, [2024-01-02,2024-05-01])",
        ),
    ],
)
def test_predicate_is_pushed_down_without_a_join(table, where, pushed):
    df = table.read(where=where)
    assert pushed in get_pushed_filters(df, "volume")[
        0
    ] and "Join" not in get_physical_plan(df)
    assert collect_sorted_rows(df) == ROWS[2:]


def test_latest_pointer_is_resolved_without_a_directory_listing(table):
    with mock.patch.object(
        StorageDirectory, "names", side_effect=AssertionError("listed")
    ):
        for version in range(2, 20):
            table.mark({"number": version})
            assert table.pointer.number == table.marks["number"] == version


def test_date_bounds_and_row_counts_are_collected_on_write_without_extra_jobs(
    spark, table
):
    later_date = day("2024-01-09")
    table.append(make_df(spark, DDL, [(later_date, "000030", 1), (None, "000030", 1)]))
    assert count_jobs(spark, table.span) == 0 and table.span() == (OLD, later_date)
    table.delete("sym_cd = '000030' OR base_dt < '2024-01-01'")
    assert table.span() == (NEW, NEW)
    table.delete("true")
    assert table.span() is None
    assert count_jobs(spark, lambda: materialize_and_count(spark.range(7))) == 1
    assert [
        materialize_and_count(spark.range(7).distinct().filter(x))[1]
        for x in ("true", "id < 0")
    ] == [7, 0]


@pytest.mark.parametrize("n_buckets", [1, 4, 16])
def test_adding_columns_does_not_shuffle_the_bucketed_table(spark, table, n_buckets):
    rows = [(base_dt, f"{i:06d}", i) for base_dt in (OLD, NEW) for i in range(40)]
    table.overwrite(make_df(spark, DDL, rows[::2]), n_buckets=n_buckets)
    table.append(make_df(spark, DDL, [*rows[1::2], (None, "000001", 1)]))
    table.delete("volume = 0")
    source_df = make_df(spark, DDL, rows).selectExpr(*KEY, "-volume AS extra")
    with stop_at("daily"):
        table.overwrite_joined(source_df, partial(widen, keys=KEY))
    plans, original_write = [], BucketSpec.write

    def capture_plan_and_write(bucket_spec: BucketSpec, joined_df, *args) -> None:
        plans.append(get_physical_plan(joined_df, "simple"))
        original_write(bucket_spec, joined_df, *args)

    with mock.patch.object(BucketSpec, "write", capture_plan_and_write):
        table.overwrite_joined(source_df, partial(widen, keys=KEY))
    target_side, source_side = plans[0].split("Exchange")
    assert re.search(r"SortMergeJoin.*FileScan.*Bucketed: true", target_side, re.DOTALL)
    assert "FileScan" not in source_side
    widened_rows = [(*row, -row[2]) for row in rows if row[2]]
    assert collect_sorted_rows(table.read()) == [
        *widened_rows,
        (None, "000001", 1, None),
    ]
    assert table.pointer.n_buckets == n_buckets and spark.catalog.listTables() == []


def test_bucket_count_scales_with_square_root_of_table_size(spark):
    sizes = (0, 7 << 20, 1 << 30, 1 << 40)
    assert [bucket_count(spark, size) for size in sizes] == [1, 2, 32, 1024]


def test_period_partition_keys_remain_strings(spark, tmp_path):
    table = Table(spark, str(tmp_path), "quarter")
    ddl = "quarter string, amount int"
    table.overwrite(make_df(spark, ddl, [("0312", 1), ("2024/Q1", 2), (None, 3)]))
    table.replace("quarter >= '2024'", make_df(spark, ddl, [("202406", 4)]))
    assert collect_sorted_rows(table.read()) == [("0312", 1), ("202406", 4), (None, 3)]


def test_reading_before_any_write_fails(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


def test_append_matches_columns_by_name_and_keeps_duplicates(table):
    table.append(table.read(["volume", "sym_cd", "base_dt"]))
    assert collect_sorted_rows(table.read()) == [row for row in ROWS for _ in range(2)]


@pytest.mark.parametrize(
    ("column", "message"),
    [
        ("volume AS shares", "missing volume; unexpected shares"),
        ("double(volume) AS volume", "volume is double, not bigint"),
    ],
)
def test_append_rejects_schema_mismatch_without_writing_files(
    table, tmp_path, column, message
):
    files = set(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatchError, match=message):
        table.append(table.read().selectExpr(*KEY, column))
    assert set(tmp_path.rglob("*")) == files


def test_delete_keeps_rows_with_null_predicate_and_rewrites_only_affected_partitions(
    table,
):
    (prior_year_file,) = [
        file for file in table.read().inputFiles() if "stored_month=2023" in file
    ]
    table.delete("volume = 0")
    assert collect_sorted_rows(table.read()) == [ROWS[0], ROWS[1], ROWS[3]]
    assert prior_year_file in table.read().inputFiles()
    paths = table.live_paths()
    table.delete("volume = 0")
    assert table.live_paths() == paths


def test_pointer_tracks_partition_directories_regardless_of_file_count(spark, table):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    table.overwrite(table.read())
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    table.delete("volume = 0")
    assert len(table.read().inputFiles()) == 3
    partition_names = [Path(path).name for path in table.live_paths()]
    assert partition_names == ["stored_month=2023-12-01", "stored_month=2024-01-01"]


def test_compact_rewrites_only_partitions_with_multiple_directories(spark, table):
    table.append(make_df(spark, DDL, ROWS[2:]), {"batch": 7})
    rows = collect_sorted_rows(table.read())
    paths = table.live_paths()
    table.compact(min_folders=3)
    assert table.live_paths() == paths
    table.compact()
    assert (
        len(table.live_paths()),
        collect_sorted_rows(table.read()),
        table.marks,
    ) == (2, rows, {"batch": 7})
    assert table.live_paths()[0] == paths[0]


def test_symbol_registry_tracks_changes_without_scanning_old_partitions(spark, store):
    table = store["daily"]
    table.overwrite(make_df(spark, DDL, [*ROWS, (NEW, "000030", 1)]))
    store.keep_register("daily")
    assert corrupt_partitions(table, before="2024-01")
    assert store.span("daily") == (OLD, NEW)
    known_symbols_df = store.symbols("daily")
    table.delete("sym_cd = '000030'", year_span(2024))
    appended_df = table.append(make_df(spark, DDL, [(day("2023-12-01"), "000040", 1)]))
    store.keep_register("daily", known_symbols_df, day("2024-01-01"), appended_df)
    expected_first_dates = [
        ("000010", OLD),
        ("000020", OLD),
        ("000040", day("2023-12-01")),
    ]
    assert collect_sorted_rows(store.symbols("daily")) == expected_first_dates
    table.overwrite(make_df(spark, DDL, []))
    assert store.symbols("daily").isEmpty() and store.span("daily") is None


def test_reads_with_stale_registry_return_current_data_without_writing(
    spark, store, tmp_path
):
    store["daily"].overwrite(make_df(spark, DDL, ROWS[2:]))
    store.keep_register("daily")
    store["daily"].append(make_df(spark, DDL, ROWS[:1]))
    files = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(store.symbols("daily")) == [
        ("000010", OLD),
        ("000020", NEW),
    ]
    assert store.span("daily") == (OLD, NEW) and set(tmp_path.rglob("*")) == files


def test_emptied_table_keeps_its_schema(spark, table):
    table.append(make_df(spark, DDL, [(None, "000030", 1)]))
    for truncate in (
        lambda: table.delete("true"),
        lambda: table.overwrite(make_df(spark, DDL, [])),
    ):
        truncate()
        assert table.read().dtypes == make_df(spark, DDL, []).dtypes
        assert table.read().isEmpty()
        table.append(make_df(spark, DDL, ROWS))


def test_merge_upserts_and_deletes_by_key(spark, table):
    upserts = [(NEW, "000010", None), (NEW, "000030", 9)]
    table.merge(make_df(spark, DDL, upserts), KEY, delete=make_df(spark, DDL, ROWS[:1]))
    assert collect_sorted_rows(table.read()) == [
        ROWS[1],
        upserts[0],
        ROWS[3],
        upserts[1],
    ]


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    with pytest.raises(SchemaMismatchError, match="missing base_dt"):
        table.overwrite(snapshot_df.selectExpr("sym_cd"))
    table.overwrite(snapshot_df.filter("volume = 5").selectExpr(*KEY))
    assert collect_sorted_rows(table.read()) == [(OLD, "000010")]
    assert collect_sorted_rows(snapshot_df) == ROWS


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, table):
    replacement_df = make_df(spark, DDL, [(NEW, "000030", 9)])
    table.mark({"month": "2023-12", "other": 1})
    with stop_at("daily"):
        table.replace("year(base_dt) = 2024", replacement_df, {"month": "2024-01"})
    with pytest.raises(Exception, match="lost task"):
        table.overwrite(
            table.read().selectExpr(*KEY, "bigint(raise_error('lost task')) AS volume")
        )
    assert (collect_sorted_rows(table.read()), table.marks["month"]) == (
        ROWS,
        "2023-12",
    )
    table.replace("year(base_dt) = 2024", replacement_df, {"month": "2024-01"})
    assert collect_sorted_rows(table.read()) == [*ROWS[:2], (NEW, "000030", 9)]
    assert table.marks == {"month": "2024-01", "other": 1}


def test_second_writer_cannot_overwrite_an_existing_version(spark, tmp_path):
    directory = StorageDirectory(spark, str(tmp_path))
    directory.create_text("versions/1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("versions/1.json", "second")
    assert directory.read_text("versions/1.json") == "first"
