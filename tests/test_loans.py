import pytest

from opsfabric.plans import loans
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loans_feed_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(loans.loans_feed(spark, folder), folder, loans.LOANS_FEED_SQL)
