"""Streaming jobs end in the same table however their input is cut, repeated or interrupted."""

import random
import re

import pytest

from fareloom import limits
from fareloom.cli import discover_jobs
from fareloom.plans import streams
from fareloom.sources.tables import stream_table
from fareloom.streaming.dedup import deduplicate_stream
from fareloom.streaming.sinks import upsert_to_table
from tests.rows import make_fare, make_edge_case_tables, make_airport_distance
from tests.support import (
    assert_same_rows,
    append_input_file,
    run_sql,
    get_reference_sql,
    to_sorted_tuples,
)

STREAM_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == streams.__name__
]


def delete_last_checkpoint_commit(output_dir):
    """Leave the progress as a crash does that comes after the sink wrote its batch."""
    (commits,) = output_dir.glob("*_progress/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_resuming_after_a_crash_neither_loses_nor_doubles(spark, job, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    tables = make_edge_case_tables()
    append_input_file(data_dir, "airport_distances", tables.pop("airport_distances"))
    for rows in tables.values():
        random.Random(3).shuffle(rows)

    def run_after_landing(*thirds):
        for name, rows in tables.items():
            for third in thirds:
                append_input_file(data_dir, name, rows[third::3])
        stored = job(spark, str(data_dir), str(output_dir), files_per_batch=1)
        assert_same_rows(stored, run_sql(get_reference_sql(job), data_dir))

    run_after_landing(0, 1)
    delete_last_checkpoint_commit(output_dir)
    run_after_landing(2)
    run_after_landing()


def test_fares_without_a_distance_are_set_aside(spark, tmp_path):
    append_input_file(
        tmp_path, "airport_distances", [make_airport_distance("AAA", 1.0)]
    )
    append_input_file(
        tmp_path,
        "fares",
        [make_fare(1), make_fare(2, iata_code="aaa"), make_fare(3, iata_code=None)],
    )
    streams.stream_enrich_fares(spark, str(tmp_path), str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out" / "fares_with_distance"))
    outcomes = [(1, "enriched"), (2, "set_aside"), (3, "set_aside")]
    assert to_sorted_tuples(stored.select("fare_id", "outcome")) == outcomes


def test_a_hot_airport_is_split_when_the_lookup_is_not_broadcast(
    spark, configure, tmp_path
):
    configure({limits.BROADCAST_BYTES.key: -1, "spark.sql.adaptive.enabled": "false"})
    append_input_file(
        tmp_path, "airport_distances", [make_airport_distance("AAA", 1.0)]
    )
    for number in range(8):
        append_input_file(
            tmp_path,
            "fares",
            [make_fare(number), make_fare(-1 - number, iata_code=None)],
        )
    stored = streams.stream_enrich_fares(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        stored, run_sql(get_reference_sql(streams.stream_enrich_fares), tmp_path)
    )
    assert (
        len(list(tmp_path.glob("out/fares_with_distance/outcome=enriched/*.parquet")))
        > 1
    )


def test_copies_are_thinned_out_by_their_keys_alone_ahead_of_the_shuffle(
    spark, capsys, tmp_path
):
    fares = stream_table(
        spark,
        append_input_file(
            tmp_path, "fares", [make_fare(1), make_fare(1), make_fare(2)]
        ),
        "fares",
        1,
    )
    writer = deduplicate_stream(fares, ["fare_id"]).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()
    query.explain()
    thinning = r"(?s)Exchange .*ArrowEvalPython \[is_first_in_batch\(fare_id#\d+L\)"
    assert re.search(thinning, capsys.readouterr().out)
    assert query.lastProgress.sink.numOutputRows == 2


def test_a_null_key_is_updated_like_any_other(spark, tmp_path):
    for number in range(2):
        append_input_file(tmp_path, "fares", [make_fare(number, iata_code=None)])
    counts = stream_table(spark, str(tmp_path), "fares", 1).groupBy("iata_code").count()
    assert to_sorted_tuples(
        upsert_to_table(counts, ["iata_code"], str(tmp_path), "counts")
    ) == [(None, 2)]


def test_a_job_leaves_no_query_running_and_no_setting_changed(spark, tmp_path):
    before = spark.conf.getAll
    streams.stream_distinct_fares(
        spark, append_input_file(tmp_path, "fares", [make_fare(1), make_fare(2)])
    )
    assert not spark.streams.active
    assert spark.conf.getAll == before


def test_many_batches_leave_two_versions(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 1})
    for number in range(20):
        append_input_file(tmp_path, "fares", [make_fare(number)])
    out = tmp_path / "out"
    stats = streams.stream_carrier_price_stats(
        spark, str(tmp_path), str(out), files_per_batch=1
    )
    assert to_sorted_tuples(stats.select("fare_count")) == [(20,)]
    assert len(list((out / "carrier_price_stats").iterdir())) == 2
