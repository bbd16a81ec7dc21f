"""Fixtures that run each query test against sample, edge-case and empty tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from tests.support.frames import LARGE_DATA_CONF
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def table_sets(
    spark: SparkSession, sample: Tables, awkward: Tables, empty: Tables
) -> dict[str, Tables]:
    """Return the datasets by name. The edge-case tables use a session that forces the large-data query plans."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    datasets = {
        "sample": sample,
        "awkward": replace(awkward, spark=large_data_session),
        "empty": empty,
    }
    return {
        name: replace(tables, companions=list(datasets.values()))
        for name, tables in datasets.items()
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request: pytest.FixtureRequest, table_sets: dict[str, Tables]) -> Tables:
    return table_sets[request.param]
