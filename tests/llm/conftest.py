import pytest

from gradeloom.llm.blocks import BLOCK_BYTES_CONF
from tests.llm.corpora import SCHEMA


@pytest.fixture
def small_blocks(configure):
    """Lower the block size so that even a small corpus is split into many blocks."""
    configure(BLOCK_BYTES_CONF, 8_000)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
