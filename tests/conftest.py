import tempfile

import pytest

from carepath.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carepath-test-ckpt-"))
    yield session


@pytest.fixture()
def table_dir(spark):
    """Write small made-up tables into a fresh folder laid out like a data folder."""
    folder = tempfile.mkdtemp(prefix="carepath-tables-")

    def write(name: str, rows: list, schema) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write
