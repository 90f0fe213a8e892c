"""Check that every job with an exact result matches its DuckDB SQL reference query."""

from importlib import import_module

import pytest

from tests.comparison import assert_same_table, run_sql

AREAS = ("loading", "audits", "classes", "features", "gains", "decisions", "streams")


def _discover_sql_jobs() -> dict:
    jobs = {}
    for area in AREAS:
        job_module, sql_module = (
            import_module(f"connsift.queries.{area}{suffix}") for suffix in ("", "_sql")
        )
        for name, job in vars(job_module).items():
            if getattr(job, "__module__", None) == job_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                jobs[name] = job, getattr(sql_module, name.upper())
    return jobs


JOBS = _discover_sql_jobs()


def assert_job_matches_sql(spark, job_name, data_dir):
    job, sql = JOBS[job_name]
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(data_dir, sql))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_job_matches_sql(spark, name, tiny_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "one_hot_encode",
        "service_attack_profile",
        "binned_information_gain",
        "detection_curves",
    ],
)
def test_job_matches_sql_with_range_partitioning_and_salted_joins(
    spark, awkward_dir, name
):
    assert_job_matches_sql(spark, name, awkward_dir)


def test_batched_gain_matches_sql_across_multiple_batches(spark, small_dir):
    assert_job_matches_sql(spark, "batched_information_gain", small_dir)
