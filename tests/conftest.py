import os

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from sluice.session import build_session

    session = build_session(master="local[4]", app_name="sluice-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh")),
                                   "spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
