"""Column expressions that read the fields of a poller log line.

A line looks like ``yyyy-MM-dd HH:mm:ss - LEVEL - message``. Each function
maps the raw ``line`` column to one derived column; all are built-in Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a line blank when it holds nothing else.
BLANK_CHARS = " \t\r\n"

# A colon, optional white space, then ASCII digits that end the text. \z is
# the true end: $ would also match before a trailing CR.
PLAYERS_PATTERN = r":\s*([0-9]+)\z"

# The server name sits between the INFO level and " :".
SERVER_NAME_PATTERN = r"- INFO - ([^:]+) :"

# Name of the group that lines whose name cannot be read fall into.
UNREADABLE_SERVER = "0"


def is_blank(line: Column) -> Column:
    """Empty, or only spaces, tabs, CR and LF."""
    return F.length(F.translate(line, BLANK_CHARS, "")) == 0


def log_date(line: Column) -> Column:
    """The first ten characters as a real ``yyyy-MM-dd`` date, else NULL."""
    head = F.substring(line, 1, 10)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def day_of_week(date: Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(date, "MMMM")


def hour_of_line(line: Column) -> Column:
    """Characters 12 and 13 as an hour 0-23, else NULL."""
    text = F.substring(line, 12, 2)
    h = F.when(text.rlike(r"^[0-9][0-9]$"), text.cast("int"))
    return F.when(h <= 23, h)


def hour_label(hour: Column) -> Column:
    """Twelve-hour label: 0 is ``12 AM``, 13 is ``1 PM``."""
    twelve = ((hour + 11) % 12 + 1).cast("string")
    return F.when(hour.isNotNull(),
                  F.concat(twelve, F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM"))))


def log_players(line: Column) -> Column:
    """The integer after a final colon, else 0; too large for 64 bits is 0."""
    digits = F.regexp_extract(line, PLAYERS_PATTERN, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def log_server_name(line: Column, players: Column) -> Column:
    """The name before `` :`` after ``- INFO - ``, only when players > 0.

    Lines whose name cannot be read give ``'0'``.
    """
    name = F.nullif(F.regexp_extract(line, SERVER_NAME_PATTERN, 1), F.lit(""))
    return F.when(players > 0, F.coalesce(name, F.lit(UNREADABLE_SERVER)))
