import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def folder(spark, request):
    """A new folder for one test's intermediate tables."""
    from tessera.session import new_run_dir

    return new_run_dir(spark, request.node.name.split("[")[0])
