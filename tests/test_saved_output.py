"""Tests for job output, idempotent reruns and recovery from failed writes.

All responses, pages and malformed lines are synthetic test data.
"""

import csv
import json
import math
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fareloom.operators.columns import literal_table
from fareloom.plans import archives, distances, features
from fareloom.sources.distance_json import save_distance_dictionary
from fareloom.sources.fare_csv import CSV
from fareloom.sources.saved import VersionedTable
from fareloom.sources.workspace import resolve_output_dir, resolve_checkpoint_dir
from tests.rows import EDGE_CASE_NAMES, make_fare, page, make_airport_distance
from tests.support import create_input_df, append_input_file, to_sorted_tuples


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def saved_files(spark, out):
    def list_part_files(table_name):
        return sorted(
            Path(VersionedTable(spark, out, table_name).current_path()).glob("part-*")
        )

    return list_part_files


@pytest.fixture
def saved_csv(saved_files):
    """Return a function that reads a saved CSV table with Python's csv module."""

    def read_records(table_name):
        records = []
        for path in saved_files(table_name):
            with path.open(encoding="utf-8", newline="") as file:
                records += csv.DictReader(file)
        return records

    return read_records


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/work"},
        sparkContext=spark.sparkContext,
    )
    resolve_checkpoint_dir(spark)
    assert resolve_output_dir(session, None).startswith("hdfs://shared/work/")
    assert resolve_output_dir(session, None) != resolve_output_dir(session, None)


def test_cluster_mode_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_temp_checkpoint_dir(monkeypatch):
    checkpoint_dirs, exit_hooks = [], []
    monkeypatch.setattr(
        "atexit.register", lambda *args, **kwargs: exit_hooks.append(partial(*args))
    )
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    checkpoint_dir = resolve_checkpoint_dir(
        SimpleNamespace(conf={}, sparkContext=context)
    )
    assert checkpoint_dirs == [checkpoint_dir]
    assert Path(checkpoint_dir).is_dir()
    exit_hooks.pop()()
    assert not Path(checkpoint_dir).exists()


def test_failed_write_leaves_previous_version_readable(spark, out):
    table = VersionedTable(spark, out, "numbers")
    assert not table.exists()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]

    table.replace(table.read().filter("id > 0"))
    assert to_sorted_tuples(table.read()) == [(1,), (2,)]


def test_csv_round_trip_is_lossless(spark, out):
    strings = [*EDGE_CASE_NAMES, '"', '""', "\r", "\n", "a\rb", "\\", '\\"']
    strings += ["\x00", "\ufeffa", "\uffff", "null", "\\N"]
    numbers = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, math.inf, -math.inf, None]
    rows = [
        (text, numbers[i % 6], date(1 + i * 300, 2, 28), text)
        for i, text in enumerate(strings)
    ]
    rows.append((None, None, None, None))
    df = literal_table(
        spark, rows, "first string, number double, day date, last string"
    )
    assert to_sorted_tuples(
        VersionedTable(spark, out, "texts", CSV).replace(df)
    ) == to_sorted_tuples(df)


def test_fare_export_converts_only_empty_strings_to_null(spark, tmp_path, out):
    data_dir = append_input_file(
        tmp_path, "fares", [make_fare(1, city_name="\uffff", country="")]
    )
    exported_df = archives.export_fares_csv(spark, data_dir, out)
    assert to_sorted_tuples(exported_df.select("city_name", "country")) == [
        ("\uffff", None)
    ]


def test_table_instance_prunes_only_its_own_old_versions(spark, out):
    VersionedTable(spark, out, "numbers").replace(spark.range(1))
    table = VersionedTable(spark, out, "numbers")
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    assert sorted(int(path.name[1:]) for path in Path(out, "numbers").iterdir()) == [
        1,
        4,
        5,
    ]
    assert table.read().count() == 5


def test_distance_upsert_is_idempotent(spark, tmp_path, out):
    append_input_file(
        tmp_path, "airport_distances", [make_airport_distance("AAA", 1.0)]
    )
    pages = [
        page(1, "aaa", "/ 2 km"),
        page(2, "aaa", "", http_code=500),
        page(3, "bbb", "/ 3 km"),
    ]
    data_dir = append_input_file(tmp_path, "distance_pages", pages)
    first_run, second_run = (
        to_sorted_tuples(distances.upsert_airport_distances(spark, data_dir, out))
        for _ in "12"
    )
    assert first_run == [("AAA", 2.0, "updated"), ("BBB", 3.0, "inserted")]
    assert second_run == [(*row[:-1], "kept") for row in first_run]


def test_fare_upsert_is_idempotent(spark, tmp_path, out):
    new_load = {"loaded_at": datetime(2020, 5, 1)}
    fares = [
        make_fare(1),
        make_fare(2, **new_load),
        make_fare(3, iata_code="BBB"),
        make_fare(5, iata_code="CCC", **new_load),
    ]
    fares.append(make_fare(4, iata_code="BBB", quote_date=date(2020, 1, 1), **new_load))
    data_dir = append_input_file(tmp_path, "fares", fares)
    first_run, second_run = (
        to_sorted_tuples(
            archives.upsert_latest_fares(spark, data_dir, out).select(
                "fare_id", "change"
            )
        )
        for _ in "12"
    )
    assert first_run == [(2, "updated"), (3, "kept"), (5, "inserted")]
    assert second_run == [(2, "kept"), (3, "kept"), (5, "kept")]


def test_malformed_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path, out
):
    lines = [
        {
            "line_id": 10 + number,
            "file_name": "a.csv",
            "line_number": number,
            "line_text": text,
        }
        for number, text in enumerate(["header", "1.5,True,,,,,,,,", "too,few"], 1)
    ]
    archives.load_fare_csv(
        spark, append_input_file(tmp_path, "fare_csv_lines", lines), out
    )
    assert to_sorted_tuples(VersionedTable(spark, out, "loaded_fares").read()) == [
        (12, 1.5, True, *[None] * 8)
    ]
    assert to_sorted_tuples(VersionedTable(spark, out, "malformed_lines").read()) == [
        (13, "a.csv", 3, "too,few")
    ]


def test_lookup_is_single_json_object_with_null_for_missing_distances(
    spark, tmp_path, out, saved_files, saved_csv
):
    append_input_file(tmp_path, "fares", [make_fare(1), make_fare(2, iata_code="BBB")])
    data_dir = append_input_file(
        tmp_path, "distance_pages", [page(1, "aaa", "/ 2.5 km")]
    )
    distances.extract_airport_distances(spark, data_dir, out)
    (file,) = saved_files("distance_lookup")
    assert json.loads(file.read_text()) == {"AAA": 2.5, "BBB": None}
    assert saved_csv("missing_distances") == [{"iata_code": "BBB", "status": "no_page"}]


def test_large_lookup_is_single_json_object(spark, out, saved_files):
    lookup_df = spark.range(200_001).selectExpr(
        "string(id) AS iata_code", "double(id) AS distance_km"
    )
    save_distance_dictionary(lookup_df, out)
    (file,) = saved_files("distance_lookup")
    assert json.loads(file.read_text()) == {str(i): i for i in range(200_001)}


def test_empty_lookup_is_empty_json_object(spark, tmp_path, out, saved_files):
    distances.export_distance_lookup(
        spark, append_input_file(tmp_path, "airport_distances", []), out
    )
    assert [file.read_text() for file in saved_files("distance_lookup")] == ["{}\n"]


def test_enrichment_overwrites_filtered_table(spark, tmp_path, out, saved_csv):
    append_input_file(
        tmp_path,
        "fares",
        [make_fare(1), make_fare(2, iata_code="BBB"), make_fare(3, country="Rare")],
    )
    data_dir = append_input_file(
        tmp_path, "distance_pages", [page(1, "aaa", "/ 2.5 km")]
    )
    archives.filter_frequent_fares(spark, data_dir, out, bound=1)
    assert sorted(record["fare_id"] for record in saved_csv("filtered_fares")) == [
        "1",
        "2",
    ]
    for _ in range(2):
        distances.enrich_fares_with_distance(spark, data_dir, out, bound=1)
        (record,) = saved_csv("filtered_fares")
        assert (record["fare_id"], record["distance_km"]) == ("1", "2.5")


def test_build_fare_features_raises_on_missing_input_column(spark, tmp_path):
    fares_df = create_input_df(spark, "enriched_fares", [make_fare(1)]).drop(
        "quote_date"
    )
    fares_df.write.parquet(str(tmp_path / "enriched_fares.parquet"))
    with pytest.raises(ValueError, match="quote_date"):
        features.build_fare_features(spark, str(tmp_path))
