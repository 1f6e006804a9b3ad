import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import tangled
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

# Each example is a batch of cases and triggers a Spark job, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone to verify results are time zone independent."""
    session = build_session(
        "tillhouse tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The suite runs many tiny jobs, so tune the JVM for startup time over peak throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory taking a DDL schema and row tuples (scalars for one column)."""

    def create_df(ddl: str, rows=()):
        schema = StructType.fromDDL(ddl)
        tuples = [(row,) for row in rows] if len(schema) == 1 else rows
        records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory) -> str:
    return tangled.write_tables(tmp_path_factory.mktemp("tangled"), tangled.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return tangled.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tangled.TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample", "tangled"])
def data_dir(request, samples, tangled_dir) -> str:
    """Parametrize over realistic source tables and small ones with nulls, duplicates and ties."""
    return str(samples / "sf0.01") if request.param == "sample" else tangled_dir
