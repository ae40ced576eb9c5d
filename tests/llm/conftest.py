"""Small made-up tables for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, columns="doc_id bigint, text string"):
        return spark.createDataFrame(rows, columns)

    return make
