import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from priceloom.session import build_session
from priceloom.sources.journal import Journal
from tests.odd_tables import HOT_PRODUCT, generate_edge_case_tables
from tests.tables import DAY, NOW, order, make_price_update, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def tiny_slices(settings):
    """Lower the hot key thresholds so that small tables exercise the code paths for large ones."""
    with settings(
        {"spark.priceloom.sliceRows": "16", "spark.priceloom.intervalBlockRows": "3"}
    ):
        yield


@pytest.fixture
def no_broadcasts(settings):
    """Treat every table as too large to broadcast."""
    with settings(
        {
            "spark.priceloom.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_shop():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd shop"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def shop_without_default_model(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    tables["saved_models"] = [
        model for model in tables["saved_models"] if model["model_key"] != "0000"
    ]
    return write_tables(tmp_path_factory.mktemp("no_default"), **tables)


@pytest.fixture(scope="session")
def shop_with_mass_copies(tmp_path_factory):
    """Create a dataset where duplicates of one order and one price update each make up half of their table."""
    tables = generate_edge_case_tables(seed=4)
    tables["product_orders"] += [order(5000, HOT_PRODUCT, NOW - 60 * DAY)] * len(
        tables["product_orders"]
    )
    tables["price_updates"] += [
        make_price_update(5000, HOT_PRODUCT, 9.0, NOW - 60 * DAY)
    ] * len(tables["price_updates"])
    return write_tables(tmp_path_factory.mktemp("mass_copies"), **tables)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes the given tables to a new data directory, leaving the other tables empty."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a failure just before a job's nth write to a matching journal."""

    @contextmanager
    def inject_failure(path_substring, nth=1):
        original_record, calls = Journal.record, []

        def record_or_fail(journal, entry):
            if path_substring in journal.path:
                calls.append(entry)
                if len(calls) == nth:
                    raise RuntimeError("stopped by the test")
            original_record(journal, entry)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Journal, "record", record_or_fail)
            yield

    return inject_failure
