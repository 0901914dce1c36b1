import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import PhysicalPlanRecorder, get_data_dir, write_tables
from tillhouse.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    return create_local_session(
        cores=4, memory="6g", settings={"spark.sql.session.timeZone": "America/Chicago"}
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )


@pytest.fixture(autouse=True)
def plans(request):
    """Fail if any executed plan, including materialized steps, has a Cartesian join or a row-at-a-time Python UDF."""
    recorder = (
        PhysicalPlanRecorder(request.getfixturevalue("spark"))
        if "spark" in request.fixturenames
        else None
    )
    yield recorder
    assert not (recorder and recorder.unscalable_steps())


@pytest.fixture(scope="session")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Return each data directory: sample tables with default settings, edge-case tables with ``many_partitions``."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
