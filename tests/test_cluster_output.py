"""Jobs that write tables need no setting on a cluster whose warehouse is a shared mount."""

from __future__ import annotations

import tempfile

import pytest

from fixture_tables import fixture_frames
from ridelens import jobs
from ridelens.llm import queries as corpus
from ridelens.sources.storage import OUTPUT_DIR_KEY, list_dirs

JOBS = [
    corpus.page_archive,
    jobs.compact_ride_events,
    jobs.curate_drivers,
    jobs.daily_reach_sketches,
    jobs.curate_ride_events,
    jobs.dedup_rides,
    jobs.load_ride_events,
    jobs.load_drivers,
    jobs.load_rides,
    jobs.refresh_all_reports,
    jobs.ride_facts,
    jobs.roster_uniqueness_check,
    jobs.ride_path_model,
    jobs.stream_daily_acceptances,
    jobs.stream_driver_daily_rollup,
    jobs.stream_driver_sessions,
    jobs.stream_ride_lifecycle,
    jobs.stream_event_quality,
    jobs.stream_weekly_activity,
    jobs.upsert_driver_daily_rollup,
    jobs.upsert_ride_lifecycle,
]


@pytest.fixture(scope="module")
def folder(spark):
    """The hand-made tables and two made-up pages, as files."""
    path = tempfile.mkdtemp(prefix="ridelens-cluster-")
    for name, rows in zip(("drivers", "rides", "ride_events"), fixture_frames(spark)):
        rows.write.parquet(f"{path}/{name}.parquet")
    pages = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture
def warehouse(spark, monkeypatch):
    """The warehouse folder of a session that takes itself for one on a cluster and has no output folder set."""
    output = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.unset(OUTPUT_DIR_KEY)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
    yield spark.conf.get("spark.sql.warehouse.dir")
    spark.conf.set(OUTPUT_DIR_KEY, output)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_writes_to_the_warehouse(spark, folder, warehouse, job):
    before = list_dirs(spark, warehouse)
    with pytest.warns(UserWarning, match="have to share"):
        job(spark, folder).collect()
    assert set(list_dirs(spark, warehouse)) > set(before)
