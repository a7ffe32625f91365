"""Fixtures for the corpus operator tests."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.corpus import get_vocabulary_path


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame of up to three partitions from a DDL schema and tuples."""

    def create_df(ddl, rows):
        arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema)
        ).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    """Return the path to the 1,000-document sample corpus."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Return a function that runs a DuckDB query against the sample corpus and fetches all rows."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="session")
def vocabulary():
    """Return the path to the corpus tokenizer file."""
    return get_vocabulary_path()
