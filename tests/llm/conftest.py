import pytest

from pricelens.session import checkpoint_dir


@pytest.fixture
def corpus(spark):
    """Make a table of documents from (doc_id, text) rows."""
    checkpoint_dir(spark)
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
