"""Tests for warehouse tables, exports, the run lock and shared scratch storage."""

import json
import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farehouse.session import create_local_df, run_concurrently
from farehouse.sources.exports import export_csv, export_json, read_csv
from farehouse.sources.lock import RunInProgressError, exclusive_run
from farehouse.sources.scratch import materialize, materialized, shared_folder
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse
from farehouse.sources.zone_lookup import (
    parse_zone_lines,
    read_lookup_lines,
    read_zone_csv,
    scan_csv_lookup,
)
from tests.rows import crashing, values

TABLE = "gold.numbers"


def test_replace_overwrites_all_partitions_even_with_empty_input(spark, warehouse):
    numbers_df = spark.range(4).withColumn("half", (F.col("id") / 2).cast("int"))
    warehouse.replace(TABLE, numbers_df, ["half"])
    assert values(warehouse.replace(TABLE, numbers_df.filter("id = 3"), ["half"])) == [
        (3, 1)
    ]
    empty_df = warehouse.replace(TABLE, numbers_df.limit(0), ["half"])
    assert (empty_df.count(), empty_df.dtypes) == (0, numbers_df.dtypes)
    assert warehouse.tables() == [TABLE]


@pytest.mark.parametrize(
    "name", ["numbers", "gold.", "../gold.numbers", "gold.numbers/.."]
)
def test_replace_rejects_malformed_table_names_and_path_traversal(
    spark, warehouse, name
):
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.replace(name, spark.range(1))


def test_view_materialization_does_not_persist_a_table(spark, warehouse):
    warehouse.materialize("models.some_numbers", spark.range(3), "view")
    assert spark.table("some_numbers").count() == 3
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    ("renaming", "value"),
    [
        (lambda source, target: "_ready" in target, 2),
        (lambda source, target: "_ready" in source, 20),
    ],
    ids=["before it counts", "between its renames"],
)
def test_upsert_crash_during_commit_loses_no_rows(spark, warehouse, renaming, value):
    def make_df(*pairs):
        return create_local_df(spark, pairs, "key int, value int")

    warehouse.upsert(TABLE, make_df((1, 1), (2, 2)), ["key"])
    with crashing(Storage, "move_folder", lambda _, *paths: renaming(*paths)):
        warehouse.upsert(TABLE, make_df((2, 20)), ["key"])
    assert values(warehouse.read(TABLE)) == [(1, 1), (2, value)]
    assert values(warehouse.upsert(TABLE, make_df((3, 3)), ["key"])) == [
        (1, 1),
        (2, value),
        (3, 3),
    ]
    assert warehouse.location(TABLE) == warehouse.path(TABLE)


def test_multi_table_replace_is_atomic(spark, warehouse):
    def make_tables(num_rows: int) -> dict:
        return dict.fromkeys((TABLE, "silver.numbers"), spark.range(num_rows))

    def get_row_counts() -> list[int]:
        return [warehouse.read(table).count() for table in warehouse.tables()]

    warehouse.replace_all(make_tables(1))
    with pytest.raises(ZeroDivisionError), warehouse.replacing() as staging:
        staging.replace_all(make_tables(2))
        assert get_row_counts() == [1, 1]
        raise ZeroDivisionError
    assert get_row_counts() == [1, 1]
    with crashing(
        Storage,
        "move_folder",
        lambda _, source, target: source.endswith("silver/numbers"),
    ):
        warehouse.replace_all(make_tables(3))
    assert get_row_counts() == [3, 3]
    warehouse.replace_all(make_tables(4))
    assert get_row_counts() == [4, 4]


def test_saved_view_reflects_source_table_changes(spark, warehouse):
    warehouse.define_view("models.ids", TABLE, ["id"])
    warehouse.replace(TABLE, spark.range(2).withColumn("other", F.lit(0)))
    assert values(Warehouse(spark.newSession(), warehouse.root).read("models.ids")) == [
        0,
        1,
    ]


def test_csv_export_overwrites_file_and_preserves_special_characters_and_order(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash\\",
        "Île 東灯街",
        "#hash",
        "N/A",
        '"',
    ]
    df = create_local_df(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    path = str(tmp_path / "out.csv")
    export_csv(spark.range(100), path)
    export_csv(df.repartition(3), path, [F.desc("n")])
    assert [row.text for row in read_csv(spark, path, df.schema).collect()] == texts[
        ::-1
    ]
    assert os.listdir(tmp_path) == ["out.csv"]


def test_empty_csv_export_includes_header(spark, tmp_path):
    export_csv(spark.range(5).filter("id < 0"), str(tmp_path / "out.csv"))
    assert (tmp_path / "out.csv").read_text() == "id\n"


def test_csv_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "out.csv").mkdir()
    with pytest.raises(Exception, match="IOException"):
        export_csv(spark.range(1), str(tmp_path / "out.csv"))
    assert (tmp_path / "out.csv").is_dir()


def test_json_export_preserves_null_fields(spark, tmp_path):
    export_json(
        create_local_df(spark, [(1, None)], "a int, b double"),
        str(tmp_path / "out.json"),
    )
    assert json.loads((tmp_path / "out.json").read_text()) == {"a": 1, "b": None}


def test_zone_csv_maps_columns_by_header_and_keeps_numeric_names_as_strings(
    spark, tmp_path
):
    path = tmp_path / "zones.csv"
    path.write_text('Zone,"LocationID",service_zone,Borough\n007,4,,Centre\n')
    assert values(read_zone_csv(spark, str(path))) == [(4, "Centre", "007", None)]
    assert dict(scan_csv_lookup(spark, str(path)).dtypes)["LocationID"] == "int"


def test_zone_release_file_is_parsed_line_by_line(spark, tmp_path):
    path = tmp_path / "release.csv"
    path.write_bytes(b'id,b,z,s\r\n1,"A, B",,C\r\n\r\n2,"broken\r\n')
    parsed_df = parse_zone_lines(read_lookup_lines(spark, str(path)))
    assert values(parsed_df, "line_no", "is_valid", "borough", "zone") == [
        (2, True, "A, B", None),
        (4, False, None, None),
    ]


def test_active_run_renews_lease_and_releases_lock_on_exit(spark, tmp_path):
    storage, lock_dir = Storage(spark), str(tmp_path)
    with exclusive_run(storage, lock_dir, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), exclusive_run(
            storage, lock_dir, lease_seconds=2
        ):
            pass
    with exclusive_run(storage, lock_dir):
        pass


def test_stale_lock_file_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lock = tmp_path / "_work-killed"
    stale_lock.touch()
    os.utime(stale_lock, (0, time.time() - 3600))
    with exclusive_run(Storage(spark), str(tmp_path)):
        assert stale_lock.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    file_uri, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        assert values(df) == [0, 1, 2]
        file_uri, *_ = df.inputFiles()
    assert not Path(file_uri.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
