import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given(test_data):
    """The path of the medium test dataset and a function that reads a table's rows by name."""
    folder = test_data / "sf0.01"
    return (
        str(folder),
        lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist(),
    )


@pytest.fixture
def uncoalesced(spark):
    """A session with AQE partition coalescing disabled, so small shuffles span many partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
