import pytest

from landfall.llm.queries import TOKENIZER_FILE
from landfall.llm.vocabulary import Vocabulary
from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)
