import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from carewatch.session import recommended_conf

    builder = SparkSession.builder.master("local[4]").appName("carewatch-tests")
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    from tests.compare import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    from tests.compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
