"""Session time zones, payload endings and repeated keys."""

import pytest

from peakwatch.functions.payload import with_payload_checks


@pytest.mark.parametrize(("tail", "reason"), [
    ("", None), (" \n", None), (" {}", "not_json"), (" junk }", "not_json"), (", {}", "not_json"), ("] }", "not_json")])
def test_payload_must_be_one_complete_object(spark, tail, reason):
    # Payloads broken on purpose for the test.
    payload = '{"response":{"servers":[{"name":"A","players":3}]}}' + tail
    row = with_payload_checks(spark.createDataFrame([(payload,)], "payload string")).first()
    assert row.reason == reason
    assert (row.servers is None) == (reason is not None)


def test_a_repeated_key_takes_its_last_value_in_every_session(spark):
    plain = spark.newSession()
    text = '{"response":{"servers":[]},"response":{"servers":[{"name":"A","name":"B","players":3}]}}'
    row = with_payload_checks(plain.createDataFrame([(text,)], "payload string")).first()
    assert row.reason is None and [tuple(s) for s in row.servers] == [("B", 3)]
