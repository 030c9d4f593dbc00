"""Finds licence statements in texts with ordered signature rules.

Texts are reduced to lower-case words. Each rule is a pattern over those words,
tried only on texts that hold the rule's keywords. Where detections overlap, one
that lies inside a detection of higher priority, or inside a longer one of the same
priority, is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm.tables import read_table

# Phrases that always name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label: pattern for the licence's name in lower-case words, and for its version if the
# label has one. Longer, more exact names precede the families they belong to.
NAMES = {
    "apache-2": (r"apache(?: software)?(?: foundation)?", r"2(?: 0)?"),
    "apache-1.1": (r"apache(?: software)?(?: foundation)?", r"1 1"),
    "mit": r"(?:the )?(?:mit|expat)(?: x11)?",
    "x11": r"x11",
    "isc": r"isc|internet systems consortium",
    "bsd-2-clause": r"(?:simplified |freebsd )?bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd",
    "bsd-3-clause": r"(?:new |revised |modified )?bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd",
    "bsd-4-clause": r"bsd 4 clause|(?:4|four) clause bsd|original bsd",
    "bsd-0-clause": r"0bsd|zero clause bsd|bsd zero clause",
    "bsd": r"bsd(?: style)?",
    "agpl-3": (r"(?:gnu )?(?:agpl|affero general public)", r"3(?: 0)?"),
    "lgpl-3": (r"(?:gnu )?(?:lgpl|lesser general public)", r"3(?: 0)?"),
    "lgpl-2.1": (r"(?:gnu )?(?:lgpl|lesser general public)", r"2 1"),
    "gpl-3": (r"(?:gnu )?(?:gpl|general public)", r"3(?: 0)?"),
    "gpl-2": (r"(?:gnu )?(?:gpl|general public)", r"2(?: 0)?"),
    "gpl": r"gnu(?: general public)?|gnu gpl|gpl",
    "gfdl": r"gnu free documentation|gfdl",
    "mpl-2": (r"mozilla public|mpl", r"2(?: 0)?"),
    "mpl-1.1": (r"mozilla public|mpl", r"1 1"),
    "epl-2": (r"eclipse public|epl", r"2(?: 0)?"),
    "epl-1": (r"eclipse public|epl", r"1(?: 0)?"),
    "eupl": r"european union public|eupl",
    "cddl": r"common development and distribution|cddl",
    "cpl-1": r"common public",
    "artistic-2": (r"(?:perl )?artistic", r"2(?: 0)?"),
    "zlib": r"zlib(?: libpng)?",
    "boost": r"boost software|bsl 1 0",
    "unlicense": r"unlicense|the unlicense",
    "wtfpl": r"wtfpl|do what the fuck you want to public",
    "openssl": r"openssl",
    "postgresql": r"postgresql",
    "python-2": r"python software foundation|psf",
    "php": r"php",
    "ruby": r"ruby",
    "ofl": r"sil open font|open font|ofl",
    "odbl": r"open database|odbl",
    "odc-by": r"open data commons attribution|odc by",
    "pddl": r"public domain dedication and|pddl",
    "ms-pl": r"microsoft public|ms pl",
    "cc0": r"cc0(?: 1 0)?|creative commons zero",
    "cc-by-nc-nd": r"(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv\w*)",
    "cc-by-nc-sa": r"(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)",
    "cc-by-nc": r"(?:cc|creative commons) (?:by nc|attribution non ?commercial)",
    "cc-by-nd": r"(?:cc|creative commons) (?:by nd|attribution no ?deriv\w*)",
    "cc-by-sa": r"(?:cc|creative commons) (?:by sa|attribution share ?alike)",
    "cc-by": r"(?:cc|creative commons) (?:by|attribution)",
    "cc": r"creative commons",
}

_GRANTED = (r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed|modify it|"
            r"modify this document) {} (?:the )?(?:terms of )?(?:an? |the )?")
# Many names are also those of publishers, so without the word licence only "under" will do.
_BY_LICENCE, _UNDER = _GRANTED.format("(?:under|by)"), _GRANTED.format("under")

# (wording around a name, words a text must hold, confidence), surest first. ``name`` may and
# ``licence`` does hold the word licence, before the version or after it.
WORDINGS = (
    (r"spdx licen[sc]e identifier {name}", ("spdx",), 1.0),
    (_BY_LICENCE + r"{licence}", ("licen",), 0.95),
    (_UNDER + r"{name}", ("under",), 0.9),
    (r"subject to (?:the )?(?:terms of )?(?:the )?{licence}", ("subject", "licen"), 0.9),
    (r"(?:{licence}|{name} licen[sc]ed)", ("licen",), 0.8),
    (r"licen[sc]e (?:is |type )?{name}", ("licen",), 0.7),
)

# Statements that do not name a licence, or only in passing. Of two that start alike the longer wins.
_ISC_GRANT = r"permission to use copy modify and or distribute this software for any purpose"
STATEMENTS = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", ("hereby",), 0.95),
    ("x11", r"the name of the x consortium shall not be used in advertising", ("consortium",), 0.95),
    ("isc", _ISC_GRANT, ("distribute",), 0.95),
    ("bsd-0-clause", _ISC_GRANT + r" with or without fee is hereby granted the software is provided", ("hereby",), 0.95),
    ("bsd", r"redistribution and use in source and binary forms", ("redistribution",), 0.9),
    ("bsd-3-clause", r"neither the name of (?:[^ ]+ ){1,12}?nor the names of its contributors may be used to endorse",
     ("endorse",), 0.9),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display",
     ("advertising",), 0.9),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy",
     ("hereby",), 0.95),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software",
     ("liable",), 0.9),
    ("unlicense", r"this is free and unencumbered software released into the public domain", ("unencumbered",), 0.95),
    ("openssl", r"this product includes software developed by the openssl project", ("openssl",), 0.9),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose "
                   r"without fee and without a written agreement is hereby granted", ("hereby",), 0.95),
    ("cc0", r"has waived all copyright and related or neighbou?ring rights", ("waived",), 0.95),
    ("public-domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", ("domain",), 0.9),
    ("proprietary", r"all rights reserved", ("reserved",), 0.5),
    ("proprietary", r"(?:may not|must not) be (?:copied|reproduced|redistributed)", ("not",), 0.5),
)


@dataclass(frozen=True)
class Rule:
    """A pattern over space-separated lower-case words; the first rules have priority."""

    label: str
    pattern: re.Pattern[str]
    keywords: tuple[str, ...]
    confidence: float


@dataclass(frozen=True)
class Detection:
    """``label`` found on the words [first, end)."""

    label: str
    first: int
    end: int
    confidence: float
    priority: int


def _forms(name: str | tuple[str, str]) -> dict[str, str]:
    """Patterns for a licence's name: with the word licence or without, and always with it."""
    word = r"(?: public)? licen[sc]e"
    if isinstance(name, str):
        return {"name": f"(?:{name})", "licence": f"(?:{name}){word}"}
    base, number = f"(?:{name[0]})", rf"(?: version| v)? ?v?{name[1]}"
    # GNU notices put the publisher between the licence and its version.
    after = rf"{word}(?: as published by the free software foundation)?(?: either)?{number}"
    before = rf"(?:version |v ?){name[1]} of the {base}{word}"
    return {"name": f"(?:{base}(?:{after}|{number})|{before})",
            "licence": f"(?:{base}(?:{after}|{number}{word})|{before})"}


def _name_keyword(name: str | tuple[str, str]) -> tuple[str, ...]:
    """The word that every form of a name holds, if the name has one form only."""
    return (name,) if isinstance(name, str) and name.isalnum() else ()


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of priority: fixed phrases, then wordings by confidence."""
    def rule(label: str, words: str, keywords: tuple[str, ...], confidence: float) -> Rule:
        return Rule(label, re.compile(rf"(?<![^ ])(?:{words})(?![^ ])"), keywords, confidence)

    phrases = [rule(label, re.escape(phrase), (phrase,), 1.0) for phrase, label in PHRASES.items()]
    named = [rule(label, wording.format(**_forms(name)), keywords + _name_keyword(name), confidence)
             for wording, keywords, confidence in WORDINGS for label, name in NAMES.items()]
    stated = [rule(*statement) for statement in STATEMENTS]
    return tuple(phrases + sorted(named + stated, key=lambda r: -r.confidence))


# Everything that separates words becomes a space, A-Z become lower case.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))


def lower_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def detect(text: str, rules: tuple[Rule, ...]) -> list[Detection]:
    """Detections in ``text``, words joined by single spaces, after suppression.

    Places of the same rule may overlap. Of equal ranges the rule that comes first wins.
    Fixed phrases always stay, even inside a longer detection.
    """
    held: dict[str, bool] = {}

    def holds(keyword: str) -> bool:
        if keyword not in held:
            held[keyword] = keyword in text
        return held[keyword]

    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
    found = []
    for priority, rule in enumerate(rules):
        if not all(map(holds, rule.keywords)):
            continue
        places = []
        match = rule.pattern.search(text)
        while match:
            places.append(match.span())
            match = rule.pattern.search(text, match.start() + 1)
        for first, last in np.searchsorted(spaces, np.array(places, np.int64).reshape(-1, 2)).tolist():
            found.append(Detection(rule.label, first, last + 1, rule.confidence, priority))
    found.sort(key=lambda d: (d.priority >= len(PHRASES), -d.confidence, d.first - d.end, d.priority))
    # Detections are short, so one that holds another starts at most a few words before it.
    longest = max((d.end - d.first for d in found), default=0)
    kept: dict[int, list[Detection]] = {}
    for d in found:
        around = (k for first in range(d.end - longest, d.first + 1) for k in kept.get(first, ()))
        if not any(d.end <= k.end and (k.label, k.priority) != (d.label, d.priority) for k in around):
            kept.setdefault(d.first, []).append(d)
    return sorted((d for same_start in kept.values() for d in same_start), key=lambda d: (d.first, d.end, d.priority))


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licence detections of every row: number of words, and for each detection its
    label, words [first, end), confidence and whether a fixed phrase made it.

    A null or empty text has no words and no detections. Every row is scanned on its
    own, so repeated rows and null keys keep a row each.
    """
    detection = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()),
                           ("confidence", pa.float64()), ("fixed", pa.bool_())])

    def scan_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        # Each rule needs its last keyword, so a text without any of them needs no pattern.
        triggers = [k.encode() for k in sorted({rule.keywords[-1] for rule in rules})]
        for rows in batches:
            counts, detections = [], []
            for value in rows.column(1):
                words = lower_words(value.as_py() or "")
                counts.append(len(words))
                line = b" ".join(words)
                found = (detect(line.decode("utf-8", "surrogatepass"), rules)
                         if any(t in line for t in triggers) else [])
                detections.append([{"label": d.label, "first": d.first, "end": d.end, "confidence": d.confidence,
                                    "fixed": d.priority < len(PHRASES)} for d in found])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(detections, pa.list_(detection))],
                names=["doc_id", "n_words", "detections"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan_task, "doc_id long, n_words long, detections array<struct<"
                   "label string, first long, end long, confidence double, fixed boolean>>")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of the fixed phrases and all licence labels."""
    scanned = scan(read_table(spark, folder, "documents"))
    fixed = F.filter("detections", lambda d: d["fixed"])
    starts = F.transform(fixed, lambda d: d["first"])

    def labels(found):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(fixed).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
