import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curricle.session import build_session
from curricle.sources import feeds
from curricle.sources.landing import Landing
from curricle.warehouse import Warehouse
from tests.odd_landing import write_edge_case_landing
from tests.support import write_feed_file


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A time zone with DST exposes any expression that treats timezone-naive timestamps as local time.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    """Return landing directories by name: generated sample data, edge cases and empty feeds."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_landing(edge_case_dir, seed=1)
    for feed in feeds.ALL_FEEDS:
        write_feed_file(empty_dir, feed, [])
    return {
        "sample": str(data_dir / "sf0.001"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    """Return a landing zone with all eight feeds empty."""
    for feed in feeds.ALL_FEEDS:
        write_feed_file(tmp_path / "landing", feed, [])
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def shuffled_rows(spark, tmp_path_factory):
    """Return a function that runs an action and counts the shuffle records written, using Spark's event log."""

    def count_shuffle_records(action: Callable[[], object]) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return sum(
            map(
                int,
                re.findall(
                    r'"Shuffle Records Written":(\d+)', (log_dir / "log").read_text()
                ),
            )
        )

    return count_shuffle_records
