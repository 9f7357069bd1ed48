import pytest

from puddlecast.session import build_session
from tests.awkward_data import write_edge_case_data
from tests.helpers import sample_data_dir


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Use a time zone far from UTC with a DST transition in the test data; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Run on four cores and retry a failed task once.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the data directory, parametrized over the sample tables and the small edge-case tables."""
    return (
        sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue("awkward_dir")
    )
