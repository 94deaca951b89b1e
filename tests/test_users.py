import json

import pytest

from opsfabric.plans import users
from tests.oracle import assert_same

CHECKED = [
    (users.user_response_ingest, users.USER_RESPONSE_INGEST_SQL),
    (users.flatten_users, users.FLATTEN_USERS_SQL),
    (users.concat_street, users.CONCAT_STREET_SQL),
    (users.skip_bad_records, users.SKIP_BAD_RECORDS_SQL),
    (users.parse_user_messages, users.PARSE_USER_MESSAGES_SQL),
    (users.user_record_adapter, users.USER_RECORD_ADAPTER_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_encoded_messages_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    flat = {(r["partition"], r["offset"]): r.asDict() for r in users.flatten_users(spark, folder).collect()}
    encoded = users.encode_json_messages(spark, folder).collect()
    assert len(encoded) == len(flat)
    for row in encoded:
        message = json.loads(bytes(row["value"]).decode("utf-8"))
        expected = dict(flat[(row["partition"], row["offset"])])
        del expected["partition"], expected["offset"]
        assert message == expected
