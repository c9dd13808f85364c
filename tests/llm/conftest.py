import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
