import re
import time

from tests.llm.texts import odd_texts, saved

from peakwatch.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def fixed_places(text: str) -> list[tuple[int, str]]:
    words = WORD.findall(text.translate(LOWER))
    return sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_fixed_phrases_equal_brute_force(spark, tmp_path):
    texts = odd_texts() + [
        "Under the MIT License. Under-the\nMIT_license, under the mit licenses", "CC BY-NC 4.0 and cc by nc by nc",
        " under the MIT license", "Apache License, Version 2.0; Apache\x7fLicense Version 2", "É under the mit license É",
        "SPDX-License-Identifier: CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-SA-4.0"]
    rows = licenses.licensed_documents(spark, saved(spark, tmp_path, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        places = fixed_places(text)
        assert r.n_words == len(WORD.findall(text.translate(LOWER)))
        assert (r.n_base, r.first_word, r.last_word) == (
            len(places), places[0][0] if places else None, places[-1][0] if places else None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""}
        assert 0 <= r.score <= 1


def test_longer_and_surer_detections_suppress_what_they_contain():
    rules = licenses.signature_rules()
    assert len(rules) > 200

    def labels(text: str) -> list[str]:
        return [d.label for d in licenses.detect(text, rules)]

    assert labels("released under the terms of the bsd 3 clause license") == ["bsd-3-clause"]
    assert labels("spdx license identifier cc by sa") == ["cc-by-sa"]
    assert labels("he sat under the bridge and did not mind") == []


# The notice that each licence asks for or is known by, shortened.
NOTICES = {
    "apache-2": "Licensed under the Apache License 2.0 (the License)",
    "apache-1.1": "The Apache Software License, Version 1.1",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "x11": "the name of the X Consortium shall not be used in advertising or otherwise",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice",
    "bsd-2-clause": "Licensed under the 2-Clause BSD License",
    "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following",
    "bsd-0-clause": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                    "fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS",
    "bsd": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "agpl-3": "modify it under the terms of the GNU Affero General Public License as published by the Free Software "
              "Foundation, either version 3 of the License",
    "lgpl-3": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
              "Foundation, either version 3 of the License",
    "lgpl-2.1": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
                "Foundation; either version 2.1 of the License",
    "gpl-3": "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
             "Free Software Foundation, either version 3 of the License",
    "gpl-2": "modify it under the terms of the GNU General Public License as published by the Free Software "
             "Foundation; version 2 of the License",
    "gpl": "may be distributed under the terms of the GNU General Public License",
    "gfdl": "modify this document under the terms of the GNU Free Documentation License, Version 1.3",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "epl-2": "made available under the terms of the Eclipse Public License 2.0 which is available at",
    "epl-1": "made available under the terms of the Eclipse Public License v1.0 which accompanies",
    "eupl": "Licensed under the EUPL, Version 1.2 or later",
    "cddl": "subject to the terms of the Common Development and Distribution License",
    "cpl-1": "made available under the terms of the Common Public License v1.0",
    "artistic-2": "modify it under the terms of the Artistic License (2.0)",
    "zlib": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "wtfpl": "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE, Version 2",
    "openssl": "This product includes software developed by the OpenSSL Project",
    "postgresql": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, "
                  "without fee, and without a written agreement is hereby granted",
    "python-2": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2",
    "php": "This source file is subject to version 3.01 of the PHP license",
    "ruby": "distributed under the Ruby license",
    "ofl": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "odbl": "is made available under the Open Database License: http",
    "odc-by": "is made available under the Open Data Commons Attribution License: http",
    "pddl": "is made available under the Public Domain Dedication and License v1.0",
    "ms-pl": "This source is subject to the Microsoft Public License",
    "cc0": "the author has waived all copyright and related or neighboring rights to this work",
    "cc-by-nc-nd": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "cc-by-nc-sa": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc": "licensed under a Creative Commons license",
}


def labels_of(text: str) -> set[str]:
    words = b" ".join(licenses.lower_words(text)).decode()
    return {d.label for d in licenses.detect(words, licenses.signature_rules())}


def test_standard_notice_of_each_licence():
    assert NOTICES.keys() == licenses.NAMES.keys()
    assert {label: labels_of(text) for label, text in NOTICES.items()} == {label: {label} for label in NOTICES}


def test_version_before_or_after_the_word_licence():
    for text in ("Apache License 2.0", "Apache 2.0 License", "version 2.0 of the Apache License", "License: Apache-2.0",
                 "Apache License, Version 2.0", "licensed under Apache 2"):
        assert labels_of(text) == {"apache-2"}, text
    for text in ("GPLv3 license", "GNU GPL v3 licensed", "GNU General Public License v3.0", "License: GPL-3.0-or-later"):
        assert labels_of(text) == {"gpl-3"}, text


def test_publishers_are_no_licences():
    for text in ("A study published by MIT found that sleep under stress is short", "Distributed by PHP under contract"):
        assert labels_of(text) == set(), text
    assert labels_of("governed by the MIT license") == {"mit"}


def test_a_long_text_full_of_notices_takes_time_in_proportion():
    text = " ".join(["cc by nc released under the mit license"] * 25_000)  # 1 MB
    started = time.process_time()
    found = licenses.detect(text, licenses.signature_rules())
    assert time.process_time() - started < 30
    assert len(found) >= 50_000 and {d.label for d in found} == {"cc-by-nc", "mit"}
