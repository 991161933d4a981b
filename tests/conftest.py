import os
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from pricelake.operators.series import CHUNK_ROWS_SETTING
from pricelake.plans.inputs import read_daily_bars
from pricelake.session import build_session, scoped_settings
from pricelake.sources.lake import Lake
from pricelake.sources.storage import Location
from pricelake.sources.task_files import TaskFolder
from pricelake.workspace import checkpoint_eagerly
from tests.support import make_daily_bars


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


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def market(spark, small_data):
    """Return the small dataset's daily bars, plus synthetic symbols with edge-case price histories."""
    rng = np.random.default_rng(6)
    random_walk = 50 * np.exp(rng.normal(0, 0.02, 330).cumsum())
    edge_cases = {
        "flat": np.full(330, 3.3),
        "flat later": np.r_[random_walk[:5], np.full(325, 7.0)],
        "single": random_walk[:1],
        "short": random_walk[:15],
        "late": np.r_[np.full(100, np.nan), random_walk[:230]],
        "holes": np.where(
            rng.random(330) < 0.2, np.nan, random_walk * rng.normal(1, 0.002, 330)
        ),
        "bad print": np.r_[random_walk[:50], 1e7, random_walk[51:]]
        * rng.normal(1, 0.01, 330),
        "near copy": random_walk * rng.normal(1, 1e-6, 330),
        **{f"copy {i}": random_walk for i in range(3)},
    }
    bars = read_daily_bars(spark, small_data, "open", "high", "low", "volume")
    return checkpoint_eagerly(bars.unionByName(make_daily_bars(spark, edge_cases)))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def small_pieces(spark):
    """Lower the chunk size so that any key with more than a few dozen rows is treated as a hot key."""
    with scoped_settings(spark, {CHUNK_ROWS_SETTING: 16}):
        yield


@pytest.fixture
def break_storage(monkeypatch, tmp_path_factory):
    """Return a function that makes the next file move (driver or task) to a path containing given text fail once."""
    rename = Location._rename
    move = TaskFolder.move
    fault_file = tmp_path_factory.mktemp("trap") / "pending"

    def maybe_fail(target):
        with suppress(FileNotFoundError):
            if (substring := fault_file.read_text()) in target:
                fault_file.unlink()
                raise OSError(f"storage failed at {substring}")

    monkeypatch.setattr(
        Location,
        "_rename",
        lambda self, old, new: maybe_fail(new.toString()) or rename(self, old, new),
    )
    monkeypatch.setattr(
        TaskFolder,
        "move",
        lambda self, old, new: maybe_fail(f"{self.uri}/{new}") or move(self, old, new),
    )
    return fault_file.write_text
