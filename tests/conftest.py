import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="pitchtables-tests-")
    session = (SparkSession.builder.master("local[4]").appName("pitchtables-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="pitchtables-case-")


def pages_df(spark, pages):
    """pages: list of (page_id, url, html) -> a web_pages DataFrame (pages made up by the tests)."""
    import datetime

    from pitchtables.sources.store import WEB_PAGES_SCHEMA

    rows = [(pid, url, datetime.datetime(2026, 1, 1, 0, 0, pid % 60), 200 if html else 0, html)
            for pid, url, html in pages]
    return spark.createDataFrame(rows, WEB_PAGES_SCHEMA)
