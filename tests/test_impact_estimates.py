import pytest

from hazardscope.plans import impact_jobs as J
from tests.compare import assert_same, reference_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_impact_series_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(J.impact_series(spark, folder), folder, reference_sql("impact_series"))
