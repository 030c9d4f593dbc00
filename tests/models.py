"""A plain reading of the poll rules, one delivery after another, to compare jobs with."""

from __future__ import annotations

import json


def decoded(payload: str | None) -> list[tuple[str, int]] | None:
    """The listed servers of a payload, or None if it is broken."""
    if payload is None or payload.strip(" \t\r\n") == "":
        return None
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    response = value.get("response") if isinstance(value, dict) else None
    if not isinstance(response, dict) or not isinstance(response.get("servers"), list):
        return None
    out = []
    for server in response["servers"]:
        if not isinstance(server, dict):
            return None
        name, players = server.get("name"), server.get("players")
        if (not isinstance(name, str) or isinstance(players, bool) or not isinstance(players, int)
                or not -2**63 <= players < 2**63):
            return None
        out.append((name, players))
    return out


def leader(servers: list[tuple[str, int]], cap: int | None = 50) -> tuple[bool, str | None, int | None]:
    """Whether anyone plays, and the busiest server with its players."""
    first, last = {}, {}
    for i, (name, players) in enumerate(servers[:cap]):
        first.setdefault(name, i)
        last[name] = players
    if not any(last[n] > 0 for n in first):
        return False, None, None
    best = max(first, key=lambda n: (last[n], -first[n]))
    return True, best, last[best]


def kept_deliveries(snapshots: list) -> list:
    """The first delivery of each poll, by feed and time of the poll."""
    first = {}
    for r in sorted(snapshots, key=lambda r: (r.received_at, r.snapshot_id)):
        first.setdefault((r.appid, r.map, r.polled_at), r)
    return [first[k] for k in sorted(first)]


def polls(snapshots: list) -> dict[tuple[int, str], list[tuple]]:
    """For each feed its valid polls in order: time, active, name and players of the busiest server."""
    out = {}
    for r in kept_deliveries(snapshots):
        servers = decoded(r.payload)
        if servers is not None:
            out.setdefault((r.appid, r.map), []).append((r.polled_at, *leader(servers)))
    return out
