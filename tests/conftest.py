import contextlib
import os
from pathlib import Path

import pytest

from starshelf.operators import iteration, skew
from starshelf.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    # Start outside the repo so Python workers cannot import the library, as on a cluster where it is not installed.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the provided datasets, keyed by scale factor, and of three generated ones."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
        ),
        "bare": samples.write_tables(
            tmp_path_factory.mktemp("bare"), samples.make_sparse_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def every_repeated_key_is_hot(monkeypatch):
    """Lower the skew thresholds so that small tables exercise the salting code paths."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "will_be_broadcast", lambda _: False)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 10**6)
    monkeypatch.setattr(iteration, "MIN_ROWS_PER_PARTITION", 10)
