"""Every query with reference SQL matches it on the sf0.01 and odd tables."""

import pytest

from payguard.plans import queries
from payguard.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows, run_reference, spark_rows


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_query_matches_reference(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    actual = spark_rows(getattr(queries, name)(spark, data_dir))
    expected = run_reference(reference_sql(name), data_dir)
    assert_same_rows(actual, expected)
