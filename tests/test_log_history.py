"""Polls and alert mails read back from text logs, against a plain reading of each line."""

import datetime as dt
import os
import re

import pytest

from peakwatch.operators import log_history as LH
from peakwatch.operators.reports import log_scan

LINES = "line_id long, log_name string, line string"


def stamp(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"[\d: -]{19}", text, re.ASCII) else None
    except ValueError:
        return None


def polls_of(lines) -> set[tuple]:
    told = {}
    for r in lines:
        text = r.line.rstrip(" \t\r\n")
        at = stamp(text[:19])
        if at is None or text[19:29] != " - INFO - ":
            continue
        poll = told.setdefault((r.log_name, at), {"leaders": [], "states": set(), "alerted": False})
        leader = re.fullmatch(r"(.*) : ([0-9]+)", text[29:], re.DOTALL)
        if leader and int(leader[2]) < 2**63:
            poll["leaders"].append((-int(leader[2]), leader[1].encode()))
        elif text[29:].startswith(("Found people playing", "No one playing")):
            poll["states"].add(text[29])
        poll["alerted"] |= text[29:] == "Sending email"
    out = set()
    for key, poll in told.items():
        if poll["leaders"] or poll["states"]:
            less, name = min(poll["leaders"], default=(None, None))
            out.add((*key, bool(poll["leaders"]) or "F" in poll["states"], name and name.decode() if name != b"" else "",
                     less if less is None else -less, poll["alerted"]))
    return out


# Lines made up for the test, some of them broken on purpose.
@pytest.mark.parametrize(("messages", "poll"), [
    (["INFO - No one playing X :("], (False, None, None, False)),
    (["INFO - Found people playing X", "INFO - Sending email"], (True, None, None, True)),
    (["INFO - B : 7", "INFO - a : 7", "INFO - A : 7 \t\r", "INFO - C : 6"], (True, "A", 7, False)),
    (["INFO -  : 5"], (True, "", 5, False)),
    (["INFO - EU : node : 0"], (True, "EU : node", 0, False)),
    (["INFO - A : 99999999999999999999"], None),
    (["INFO - Sending email"], None),
    (["ERROR - A : 5"], None),
])
def test_one_poll(spark, messages, poll):
    lines = spark.createDataFrame([(i, "x.log", f"2024-03-10 02:30:00 - {m}") for i, m in enumerate(messages)], LINES)
    assert [tuple(r)[2:] for r in LH.polls_from_logs(lines).collect()] == ([poll] if poll else [])


def test_mail_report(spark):
    sending, failed = " - INFO - Sending email", " - ERROR - Error sending email:"
    texts = [f"2024-01-01 10:00:00{sending}", f"2024-01-01 10:00:00{sending} \r", f"2024-01-01 11:00:00{sending}",
             f"2024-01-01 11:00:01{failed} relay:587", f"2024-01-01 11:00:02{failed}", f"2024-01-01 11:00:03{failed}  Zone ",
             f"2024-01-02 11:00:03{failed} relay:587", f"2024-01-03 11:00:00{sending}", f"2024-02-30 11:00:00{sending}",
             "2024-01-04 10:00:00 - INFO - sending email", "2024-01-04 10:00:00 - INFO - Sending email now"]
    lines = spark.createDataFrame([(i, "x.log", t) for i, t in enumerate(texts)], LINES)
    assert sorted((r.date.day, *r[2:]) for r in LH.mail_report(log_scan(lines)).collect()) == [
        (1, 2, 3, ["", "Zone", "relay:587"]), (2, 0, 1, ["relay:587"]), (3, 1, 0, [])]
