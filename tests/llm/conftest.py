import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from rows import documents as build


@pytest.fixture(scope="module")
def documents(spark):
    return build(spark).cache()


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
