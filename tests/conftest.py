import os

import pytest

from clickflow.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(
        cores=4,
        shuffle_partitions=4,
        app_name="clickflow-tests",
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
