"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import chdir
from functools import partial
from threading import Event, Thread

import pytest

from filmloom.session import build_session
from filmloom.sources.outputs import Output
from filmloom.sources.tables import literal_table
from tests.awkward_catalog import generate_edge_case_tables, write_tables

FILM_SCHEMA = (
    "line_no bigint, id bigint, title string, release_year int, genres string, director string, "
    "country string"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        # Test tables are too small to benefit from large memory pages or the C2 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=800m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Start in a temp directory so Python workers cannot import the library, as on a cluster
    # where it is not installed.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def lost_shuffles(spark):
    """Simulate losing the worker that holds all shuffle outputs during every other job.

    Yields the set of stage ids observed being retried.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = Event()
    disrupted_jobs = set()
    retried_stages = set()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            job_ids = set(tracker.getActiveJobsIds())
            if any(job_id % 2 for job_id in job_ids) and disrupted_jobs.isdisjoint(
                job_ids
            ):
                disrupted_jobs.update(job_ids)
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    fault_injector = Thread(target=inject_worker_loss)
    fault_injector.start()
    yield retried_stages
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(literal_table, spark)


@pytest.fixture
def films(table):
    """Return a factory that builds a film DataFrame from dicts.

    By default, ``line_no`` and ``id`` count from 1 and all other columns are null.
    """
    column_names = [column.split()[0] for column in FILM_SCHEMA.split(", ")]

    def make_films(*rows):
        numbered_rows = (
            {"line_no": n, "id": n, **row} for n, row in enumerate(rows, 1)
        )
        return table(
            [[row.get(name) for name in column_names] for row in numbered_rows],
            FILM_SCHEMA,
        )

    return make_films


@pytest.fixture
def three_films(table):
    """Return three films whose expected scores were computed by hand."""
    rows = [
        (1, 1, "Action Film", 1999, "Action", "Director A", "USA"),
        (2, 2, "Drama Film", 2000, "Drama", "Director B", "UK"),
        (3, 3, "Action Drama", 2001, "Action, Drama", "Director A", "USA"),
    ]
    return table(rows, FILM_SCHEMA)
