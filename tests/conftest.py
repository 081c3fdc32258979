import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import RATING_SCHEMA

# Six users covering a half-star rating, an item id gap, a user with no overlap and tied distances.
SAMPLE_RATINGS = {
    1: {1: 5, 2: 3, 3: 4},
    2: {1: 4, 2: 3, 3: 5, 4: 2},
    3: {1: 5, 5: 4},
    4: {2: 1, 3: 2, 4: 5},
    5: {7: 3.5},
    6: {3: 4, 5: 2},
}

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.default.parallelism", "2")
        # On a few hundred rows, compiling and recording plans takes longer than running them.
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.maxPlanStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        # Use a non-UTC zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def hand_ratings(spark):
    rows = [
        (u, i, float(r))
        for u, history in SAMPLE_RATINGS.items()
        for i, r in history.items()
    ]
    return spark.createDataFrame(rows, RATING_SCHEMA).cache()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_data.write(data_dir)
    return str(data_dir)
