import os
import tempfile

import pytest

from basketlens.session import OUTPUT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketlens-test-")
    session = build_session(
        app_name="basketlens-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={
            OUTPUT_DIR_KEY: os.path.join(scratch, "out"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
