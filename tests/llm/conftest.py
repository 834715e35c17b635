import pytest

COLUMNS = "doc_id long, text string, score double, id string"


@pytest.fixture
def docs_of(spark):
    """Documents from texts; the extra columns have names that the operators use themselves, and hold nulls."""
    return lambda texts, first=0: spark.createDataFrame([(first + k, t, None, None) for k, t in enumerate(texts)], COLUMNS)
