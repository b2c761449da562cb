import logging
import os

import pytest

from landfall import workspace
from landfall.session import build_session, temporary_settings
from landfall.sources.store import Store
from tests.odd_tables import HEADER, write_archive

# Ten synthetic records covering each kind of missing value and each threshold boundary.
TEN_RECORDS = """\
2018,Enero,Venezuela,862,"30,000","29,998",2,"60,000","6.42,-66.59"
2018,Febrero,Venezuela,862,"20,000","30,000",,"50,000","6.42, -66.59"
2018,Enero,Perú,604,"2,500","2,500",0,"5,000","(-9.19, -75.02)"
2019,Enero,Perú,604,,"5,001",0,"5,001",
2019,Marzo,"Corea, República de",410,30,90,0,120,"35.9,127.8,0"
2019,Abril,España,724,0,0,0,0,"40.46,x"
2019,Mayo,Apátrida,,1,3,0,4,0
2020,Junio,España,724,5,5,0,,"40.46,-3.75"
2020,Julio,,999,60,60,0,120,"0,0"
2020,Agosto,Chile,152,1,1,0,n/d,"-35.68,-71.54"
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("landfall-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the archive sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Provide an isolated scratch root so a test can check for leftover files."""
    folder = tmp_path / "scratch"
    monkeypatch.setattr(workspace, "shared_root", lambda spark: str(folder))
    return folder


@pytest.fixture
def arrivals_csv(tmp_path):
    path = tmp_path / "arrivals.csv"
    path.write_text(f"{HEADER}\n{TEN_RECORDS}", encoding="utf-8")
    return str(path)


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, logger="landfall")
    return caplog


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so shuffles keep multiple partitions, as they do on large data."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
