"""Small hand-made inputs with hand-worked expected values.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from peakwatch.sources.tables import FEEDS_SCHEMA, LOG_LINES_SCHEMA, SNAPSHOTS_SCHEMA

LONG = "abcdefghijklmnopqrstuvwxyz0123456789"
RECIPIENTS = "a@example.com, b@example.com"


def payload(*servers: tuple[str, int]) -> str:
    return json.dumps({"response": {"servers": [{"name": n, "players": p, "addr": "x"} for n, p in servers]}})


# Polls of feed (440, 'demo'): time, servers in order, leader, sent_before, outcome.
POLLS = [
    ("2024-01-01 00:05:00", [], None, 0, "idle"),
    ("2024-01-01 00:10:00", [("A", 0), ("B", 0)], None, 0, "idle"),
    ("2024-01-01 09:00:00", [("A", 1)], ("A", 1), 0, "below_threshold"),
    ("2024-01-01 12:00:00", [("A", 10)], ("A", 10), 0, "below_threshold"),
    ("2024-01-01 12:05:00", [("B", 11), ("A", 11)], ("B", 11), 0, "sent"),
    ("2024-01-01 12:10:00", [("A", 30), ("B", 12), ("A", 2)], ("B", 12), 1, "sent"),
    ("2024-01-01 13:00:00", [("A", 3), ("B", 15), ("A", 15)], ("A", 15), 2, "sent"),
    ("2024-01-01 13:05:00", [(LONG, 20)], (LONG, 20), 3, "sent"),
    ("2024-01-01 23:55:00", [("A", 24)], ("A", 24), 4, "quota_exhausted"),
    ("2024-01-01 23:59:00", [("A", 5)], ("A", 5), 4, "below_threshold"),
    ("2024-01-02 00:00:00", [("A", 13)], ("A", 13), 0, "sent"),
]

# Broken deliveries of feed (440, 'demo') and the reason each is rejected.
BROKEN = [
    ("2024-01-03 00:00:00", "<html>", "not_json"),
    ("2024-01-03 00:05:00", '{"response":{}}', "no_servers"),
    ("2024-01-03 00:10:00", '{"response":{"servers":[{"name":"A"}]}}', "bad_server"),
    ("2024-01-03 00:15:00", '{"response":{"servers":[{"name":"A","players":"x"}]}}', "bad_server"),
    ("2024-01-03 00:20:00", '{"response":{"servers":[{"name":"A","players":7.5}]}}', "bad_server"),
    ("2024-01-03 00:25:00", '{"response":{"servers":[{"name":5,"players":7}]}}', "bad_server"),
    ("2024-01-03 00:30:00", '{"response":{"servers":[{"name":null,"players":7}]}}', "bad_server"),
    ("2024-01-03 00:35:00", '{"response":{"servers":[{"name":"A","players":99999999999999999999}]}}', "bad_server"),
    ("2024-01-03 00:40:00", '{"response":{"servers":[{"name":"A","players":1', "not_json"),
    ("2024-01-03 00:45:00", '42', "not_json"),
    ("2024-01-03 00:50:00", ' \t\r\n', "missing"),
    ("2024-01-03 00:55:00", None, "missing"),
    ("2024-01-03 01:00:00", '{"response":{"servers":{}}}', "no_servers"),
    ("2024-01-03 01:05:00", '{"response":[]}', "no_servers"),
    ("2024-01-03 01:10:00", '{"response":{"servers":[3]}}', "bad_server"),
    ("2024-01-03 01:15:00", '{"response":{"servers":[]}} trailing', "not_json"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def snapshot_rows(with_broken: bool = True) -> list[tuple]:
    rows = []
    for i, (t, servers, *_rest) in enumerate(POLLS):
        rows.append((100 + i, 440, "demo", ts(t), ts(t) + dt.timedelta(seconds=3), payload(*servers)))
    if with_broken:
        for i, (t, raw, _reason) in enumerate(BROKEN):
            rows.append((200 + i, 440, "demo", ts(t), ts(t) + dt.timedelta(seconds=3), raw))
    return rows


def snapshots_df(spark: SparkSession, rows: list[tuple] | None = None):
    return spark.createDataFrame(rows if rows is not None else snapshot_rows(), SNAPSHOTS_SCHEMA)


def feeds_df(spark: SparkSession, label: str = "DEMO", recipients: str | None = RECIPIENTS):
    return spark.createDataFrame([(1, 440, "demo", label, 10, 4, recipients)], FEEDS_SCHEMA)


# Log lines with weekday, hour label, month, players and server name.
LOG = [
    ("2024-01-01 00:05:00 - INFO - No one playing demo :(", "Monday", "12 AM", "January", 0, None),
    ("2024-01-01 09:00:00 - INFO - Alpha : 1", "Monday", "9 AM", "January", 1, "Alpha"),
    ("2024-01-01 12:05:00 - INFO - Found people playing Demo", "Monday", "12 PM", "January", 0, None),
    ("2024-01-01 12:05:00 - INFO - Alpha : 11", "Monday", "12 PM", "January", 11, "Alpha"),
    ("2024-01-01 12:05:00 - INFO - Sending email", "Monday", "12 PM", "January", 0, None),
    ("2024-02-06 13:00:00 - INFO - EU : node 2 : 7", "Tuesday", "1 PM", "February", 7, "EU"),
    ("2024-02-06 13:05:00 - INFO - host:27015 : 9", "Tuesday", "1 PM", "February", 9, "0"),
    ("2024-04-02 22:00:00 - ERROR - Error sending email: relay:587", "Tuesday", "10 PM", "April", 587, "0"),
    ("2025-01-06 12:30:00 - INFO - Beta : 14", "Monday", "12 PM", "January", 14, "Beta"),
    ("2025-01-06 12:35:00 - INFO - Red, Blue : 6", "Monday", "12 PM", "January", 6, "Red, Blue"),
]

# Lines that are skipped (blank) or rejected, with the reason.
ODD_LOG = [
    ("", None),
    (" \t\r\n", None),
    ("not a log line", "bad_date"),
    ("﻿", "bad_date"),
    ("2024-02-30 10:00:00 - INFO - A : 1", "bad_date"),
    ("2024-13-01 10:00:00 - INFO - A : 1", "bad_date"),
    ("2024-01-01 24:00:00 - INFO - A : 1", "bad_hour"),
    ("2024-01-01 7:00:00 - INFO - A : 1", "bad_hour"),
]


def log_df(spark: SparkSession, with_odd: bool = True):
    rows = [(i, "demo.log", line) for i, (line, *_r) in enumerate(LOG)]
    if with_odd:
        rows += [(100 + i, "demo.log", line) for i, (line, _reason) in enumerate(ODD_LOG)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)
