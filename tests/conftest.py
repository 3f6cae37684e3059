"""Shared fixtures for the Spark session and marketplace export directories."""

import os
from pathlib import Path

import hypothesis
import pytest

from tests import marketplace
from tillwise.operators import joins
from tillwise.runtime.session import build_session, settings

# Each example runs Spark jobs, so use a few examples with many values each.
hypothesis.settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST time zone and Turkish locale; neither should affect results."""
    session = build_session(
        "tillwise-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.extraJavaOptions": "-Duser.language=tr -XX:+UseParallelGC -Xms3g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input query plans: disable auto-broadcast and coalescing, and sample more keys."""
    monkeypatch.setattr(joins, "ROWS_PER_PROBE", 4)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def exports():
    """Return the path to the sample marketplace dataset (about 5,000 orders)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory):
    """Write a small marketplace dataset with hot keys, nulls, duplicates and edge-case values."""
    return marketplace.write_exports(
        tmp_path_factory.mktemp("odd"), marketplace.make_edge_case_records()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    """Write a marketplace dataset with no records."""
    return marketplace.write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["exports", "odd_exports", "empty_exports"])
def any_exports(request):
    """Parametrize over all three datasets, using large-input plans for the edge-case dataset."""
    if request.param == "odd_exports":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
