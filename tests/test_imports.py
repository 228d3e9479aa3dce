"""Tests for ingesting raw files into tables and passing job output to downstream jobs.

The responses and lines are synthetic, and some are intentionally malformed.
"""

from datetime import date

import pytest

from fareloom.plans import archives, features, prices, quality
from fareloom.sources.fare_csv import read_csv_lines
from fareloom.sources.saved import VersionedTable
from tests.rows import make_fare
from tests.support import create_input_df, append_input_file, to_sorted_tuples

CSV_LINE_TEMPLATE = (
    "{},True,2020-04-{},2020-07-01,2020-07-08,Telore,Kirutho,AAA,Heroka,NA"
)


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_csv_import_is_idempotent_and_reports_rejected_lines(spark, tmp_path):
    lines = [
        "header",
        CSV_LINE_TEMPLATE.format(10, 20),
        "",
        "header",
        CSV_LINE_TEMPLATE.format(30, 21),
        CSV_LINE_TEMPLATE.format(1, 31),
    ]
    files = {
        "a b+c.csv": "\n".join(lines) + "\n",
        "only.csv": CSV_LINE_TEMPLATE.format(5, 20) + "\n",
    }
    landing_dir = write_files(tmp_path / "landed", files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        report_df = archives.import_fare_csv_folder(spark, landing_dir, output_dir)
    assert to_sorted_tuples(report_df) == [
        ("a b+c.csv", 6, 2, [4, 6], 20.0, date(2020, 4, 21)),
        ("only.csv", 1, 0, [], None, None),
    ]
    rejected_df = VersionedTable(spark, output_dir, "rejected_lines").read()
    assert to_sorted_tuples(rejected_df) == [
        ("a b+c.csv", 4, "header"),
        ("a b+c.csv", 6, lines[5]),
    ]
    assert to_sorted_tuples(prices.top_carriers_by_count(spark, output_dir)) == [
        (1, "Heroka", 2, 20.0, "20.00")
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    text = "".join(f"{line_number}\r\n" for line_number in range(1, 601))
    lines_df = read_csv_lines(
        spark, write_files(tmp_path, {"a.csv": text, "b.csv": text}), "\r\n"
    )
    assert lines_df.count() == 1200
    assert lines_df.filter("line_text != string(line_number)").isEmpty()


def test_missing_input_column_raises(spark, tmp_path):
    create_input_df(spark, "fares", [make_fare(1)]).drop("country").write.parquet(
        str(tmp_path / "fares.parquet")
    )
    with pytest.raises(ValueError, match="country"):
        quality.rarest_countries(spark, str(tmp_path))


def test_build_fare_features_rejects_filtered_but_unenriched_fares(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "fares", [make_fare(1)])
    archives.filter_frequent_fares(spark, data_dir, data_dir, bound=0)
    with pytest.raises(ValueError, match="distance_km"):
        features.build_fare_features(spark, data_dir)
