"""Declared schemas agree with the stored tables (names and types, in order)."""

import pytest

from lawsift import schemas
from lawsift.sources.tables import table_path


@pytest.mark.parametrize("name", sorted(schemas.TABLES))
def test_declared_schema_matches_files(spark, sf0001, name):
    stored = spark.read.parquet(table_path(sf0001, name)).schema
    declared = schemas.TABLES[name]
    assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in declared]
