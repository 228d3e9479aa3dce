"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from fareloom import limits
from fareloom.cli import discover_jobs
from fareloom.plans import archives, distances, features, prices, quality
from tests.rows import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_input_file,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_reference_sql(job)]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in make_edge_case_tables().items():
        append_input_file(data_dir, table_name, rows[::2])
        append_input_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in make_edge_case_tables():
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


def check(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), run_sql(get_reference_sql(job), data_dir))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons on one dataset concurrently, since each spends most of its time waiting."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                inheritable_thread_target(spark)(check), spark, job, data_dir
            )
            for job in JOBS_WITH_SQL
            if f"test_job_matches_its_sql[{request.param}-{job.__name__}]"
            in selected_tests
        }


@parametrize_jobs(JOBS_WITH_SQL)
def test_job_matches_its_sql(comparisons, job):
    comparisons[job].result()


@parametrize_jobs(
    [
        archives.filter_frequent_fares,
        quality.flag_duplicate_fares,
        quality.describe_numeric_columns,
        prices.country_median_prices,
        prices.carrier_price_boxplots,
        distances.export_distance_lookup,
        features.assemble_feature_vectors,
    ]
)
def test_job_matches_sql_when_size_limits_are_exceeded(spark, configure, job, odd_dir):
    configure(
        {
            limits.BROADCAST_BYTES.key: 0,
            limits.SORT_ROWS.key: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    check(spark, job, odd_dir)


@parametrize_jobs(
    [
        archives.upsert_latest_fares,
        archives.union_fare_archives,
        features.build_fare_features,
    ]
)
def test_job_matches_sql_in_non_utc_time_zone_with_ansi_disabled(
    spark, configure, job, odd_dir
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": False,
        }
    )
    check(spark, job, odd_dir)
