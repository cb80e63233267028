"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from softbins.llm.vocabulary import read_vocabulary
from tests.conftest import override_spark_conf


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Disable AQE partition coalescing so that small results span several partitions, as large ones would."""
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_buffer(read_vocabulary())
