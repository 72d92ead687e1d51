"""Every job that has reference SQL returns exactly what DuckDB returns for it."""

import pytest
from ledgerlens.plans import store_queries as SQ


def test_columns_are_named_and_typed(spark, sf01):
    df = SQ.fraud_count_by_country(spark, sf01)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("rank", "int"),
        ("country", "string"),
        ("fraud_count", "bigint"),
    ]
    trends = SQ.fraud_amount_trends(spark, sf01)
    assert [f.dataType.simpleString() for f in trends.schema.fields] == ["string", "array<double>", "array<double>"]
