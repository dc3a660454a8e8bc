"""A local Spark session for tests, with a scratch checkpoint folder when none is set."""

import tempfile

import pytest
from pyspark.sql import SparkSession

from starmart import session


@pytest.fixture(scope="session")
def spark():
    spark = (
        SparkSession.builder.master("local[8]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.configure(spark)
    try:
        session.shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-tests-"))
    yield spark
