import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Return an isolated session, as corpus operators change settings. Auto-broadcast is off to simulate large data."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_session


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> dict[int, str]:
    """Return the texts in the documents table, keyed by doc_id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
