"""Test that every job with an exact result matches its reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from hailstone.catalog import JOBS
from tests.compare import assert_matches_sql

# These columns contain the run timestamp, so the reference SQL cannot reproduce them. Other tests cover them.
RUN_TIME_COLUMNS = {
    "ingest_trips": ["ingestion_date"],
    "ingest_weather": ["ingestion_date"],
    "ingest_zones": ["ingestion_date"],
    "quarantine_all_sources": ["ingestion_timestamp", "record_content"],
}


def get_reference_sql(job):
    """Return the query constant named after the job in its sibling ``sql`` module, or None if there is none."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


REFERENCE_QUERIES = {
    name: sql for name, job in JOBS.items() if (sql := get_reference_sql(job))
}


def check(spark, name, folder):
    assert_matches_sql(
        JOBS[name](spark, folder).drop(*RUN_TIME_COLUMNS.get(name, [])),
        folder,
        REFERENCE_QUERIES[name],
    )


@pytest.fixture(scope="class")
def checks(request, spark):
    """Run the class's selected checks in a thread pool, since one job on such small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryStatedResult:
    @pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
    @pytest.mark.parametrize("name", REFERENCE_QUERIES)
    def test_job_matches_reference_sql(self, checks, name, tables):
        checks[name, tables].result()


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["curated_trips", "fare_outliers", "permit_window_pickups", "pois_in_areas"]
)
def test_job_matches_reference_sql_without_broadcast_joins(spark, awkward_dir, name):
    check(spark, name, awkward_dir)
