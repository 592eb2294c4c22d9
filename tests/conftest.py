import os
import tempfile

import pytest

from faultline.session import make_session


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="faultline-tests-")
    s = make_session("local[*]", app="faultline-tests", shuffle_partitions=8,
                     extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    s.sparkContext.setCheckpointDir(scratch)
    yield s
    s.stop()
