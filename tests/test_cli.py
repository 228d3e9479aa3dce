"""Tests for the command-line interface."""

import pytest

from fareloom.cli import discover_jobs, main
from fareloom.sources.saved import VersionedTable
from tests.rows import make_fare
from tests.support import append_input_file, to_sorted_tuples


def test_job_accepts_options_and_prints_and_saves_result(spark, tmp_path, capsys):
    data_dir = append_input_file(
        tmp_path,
        "fares",
        [make_fare(1), make_fare(2), make_fare(3, country="Pekaglin")],
    )
    output_dir = str(tmp_path / "out")
    main(
        [
            "rarest_countries",
            data_dir,
            "--count",
            "1",
            "--bound",
            "0",
            "--save-to",
            output_dir,
        ]
    )
    assert "Pekaglin" in capsys.readouterr().out
    assert to_sorted_tuples(
        VersionedTable(spark, output_dir, "rarest_countries").read()
    ) == [(1, "Pekaglin", 1, True)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
