import os

import pytest

from tests.streams import System
from txnrisk.operators.ordered import SLICE_ROWS_SETTING
from txnrisk.plans.workspace import Workspace
from txnrisk.queries.inputs import load_deployed_bundle
from txnrisk.runtime import session_builder
from txnrisk.streaming import lookups

JVM_OPTIONS = (
    # Test inputs are too small to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Mimic a machine with no locale configured, to expose any dependence on the default charset.
    "-Dfile.encoding=US-ASCII",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("txnrisk tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def bundle(spark, data_dir):
    return load_deployed_bundle(spark, data_dir)


@pytest.fixture
def new_system(spark, tmp_path_factory, monkeypatch):
    # Compact lookups after every second part so that short tests read both compacted and uncompacted state.
    monkeypatch.setattr(lookups, "LOOSE_PARTS", 2)
    return lambda **kwargs: System.at(spark, tmp_path_factory.mktemp("live"), **kwargs)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that groups of a few dozen rows exceed the limit for a single task."""
    spark.conf.set(SLICE_ROWS_SETTING, "20")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole_groups", "sliced_groups"])
def either_slicing(request):
    if request.param == "sliced_groups":
        request.getfixturevalue("tiny_slices")
