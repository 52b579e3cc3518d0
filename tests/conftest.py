import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.brute_force.help_desk import HelpDesk
from tests.odd_rows import generate_edge_case_rows
from ticketveil import Analyzer, Dictionaries
from ticketveil.cli import SPARK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with a time zone far from UTC, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config(map=SPARK_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """The root directory of the test datasets, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def help_desk(test_data, tmp_path_factory):
    """The reference implementation over the smallest dataset, with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in generate_edge_case_rows().items():
        table = pq.read_table(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return HelpDesk(folder)


@pytest.fixture(scope="session")
def larger_desk(test_data):
    """The reference implementation over a dataset with enough annotated tickets for training."""
    return HelpDesk(test_data / "sf0.01")


@pytest.fixture(scope="session")
def dictionary_tables(spark, help_desk):
    names = ("word_lists", "user_accounts", "companies", "projects")
    return [spark.read.parquet(f"{help_desk.folder}/{name}.parquet") for name in names]


@pytest.fixture(scope="session")
def analyzer(dictionary_tables):
    return Analyzer(Dictionaries(*dictionary_tables))
