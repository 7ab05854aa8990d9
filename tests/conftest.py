import os
from pathlib import Path

import pytest

from marketmesh.algorithms import adjacency
from marketmesh.operators import skew
from marketmesh.session import session_builder
from tests import made_up

# Test runs are too short to amortize the overhead of the C2 JIT compiler or a concurrent GC.
JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", tmp_path_factory.mktemp("shared").as_uri())
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with a half-hour offset and DST to catch code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


def lower_skew_thresholds(monkeypatch) -> None:
    """Lower the hot-key thresholds so that small datasets exercise skew splitting."""
    monkeypatch.setattr(skew, "PIECE_ROWS", 4)
    monkeypatch.setattr(skew, "TILE_ROWS", 2)
    monkeypatch.setattr(adjacency, "HUB_SHARE", 0)
    monkeypatch.setattr(adjacency, "MIN_PARTITION_ARCS", 1)


@pytest.fixture
def tiny_pieces(monkeypatch):
    lower_skew_thresholds(monkeypatch)
