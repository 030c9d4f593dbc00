"""Message texts of the poller and the column expressions that build them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poller log messages and alert subject, as the poller writes them. The label
# and the limit are filled in per feed.
IDLE_MESSAGE = "No one playing {label} :("
FOUND_MESSAGE = "Found people playing {label}"
LEADER_MESSAGE = "{name} : {players}"
SENDING_MESSAGE = "Sending email"
LIMIT_MESSAGE = "Email limit of {limit} reached for today. No email will be sent."
SUBJECT = "PEOPLE ON {label}: {name}... has {players} players"

# Level of every log line that is no error.
LEVEL_INFO = "INFO"

# Characters of the leader's name kept in a subject.
SUBJECT_NAME_CHARS = 30

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class Messages:
    """Message templates; ``{label}``, ``{name}``, ``{players}`` and
    ``{limit}`` are replaced by column values."""

    idle: str = IDLE_MESSAGE
    found: str = FOUND_MESSAGE
    leader: str = LEADER_MESSAGE
    sending: str = SENDING_MESSAGE
    limit: str = LIMIT_MESSAGE
    subject: str = SUBJECT


def fill(template: str, **values: Column) -> Column:
    """Replace ``{key}`` placeholders in ``template`` by column values.

    Literal parts stay literal, so no ``%`` or brace in the data is
    interpreted. Placeholders without a value are kept as text.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.group(1) not in values:
            continue
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)].cast("string"))
        pos = m.end()
    if pos < len(template) or not parts:
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def log_line(stamp: Column, message: Column, level: str = LEVEL_INFO) -> Column:
    """``<stamp> - LEVEL - <message>`` with the stamp to the second."""
    return F.concat(F.substring(stamp.cast("string"), 1, 19), F.lit(f" - {level} - "), message)


def alert_subject(label: Column, top_name: Column, top_players: Column,
                  template: str = SUBJECT) -> Column:
    """Subject line with the leader's name cut to 30 code points."""
    return fill(template, label=label,
                name=F.substring(top_name, 1, SUBJECT_NAME_CHARS),
                players=top_players)
