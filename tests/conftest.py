from contextlib import ExitStack

import pytest

from termwise.operators.skew import HOT_KEY_SETTING
from termwise.session import build_session
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import get_sample_folder, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request, configure):
    """Run a test twice: with the default settings, then treating any key with more than two rows as a hot key."""
    if request.param == "hot keys":
        configure(HOT_KEY_SETTING, 2)


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory):
    return write_dirty_copy(
        get_sample_folder("sf0.001"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_empty_copy(
        get_sample_folder("sf0.001"), tmp_path_factory.mktemp("empty")
    )
