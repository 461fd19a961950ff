import os
from pathlib import Path

import pytest

from shelfproof.session import session_builder
from tests.tangled import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("shelfproof-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic catalog of 20,000 copies."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    """Return the path to a small fuzzed catalog with many nulls, ties, cycles and hot keys."""
    return generate_fuzz_tables(seed=1).write(tmp_path_factory.mktemp("tangled"))
