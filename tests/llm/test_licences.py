"""Licence texts and statements are found by their sentences."""

from __future__ import annotations

from cabwise.llm.licences import SENTENCES, scan_licences

from .helpers import documents, prose

BSD2 = "{}:\n\n1. {}.\n\n2. {}.".format(*(SENTENCES[i][0] for i in ("bsd-grant", "bsd-source", "bsd-binary")))

ENDORSE = (
    "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this\n"
    "software without specific prior written permission"
)


def found(spark, texts, extra=""):
    return {r.doc_id: (r.licences, r.unmatched) for r in scan_licences(documents(spark, texts, extra)).collect()}


def test_rules_match_in_order(spark):
    three = BSD2 + "\n\n3. " + ENDORSE.format("the copyright holder") + "."
    mit = SENTENCES["mit-grant"][0].replace(", ", ",\n") + ":\n\n" + SENTENCES["mit-notice"][0].upper() + "."
    texts = [BSD2, three, mit, "No end mark |\nReleased under the MIT License.\nMore", BSD2 + "\n" + mit, SENTENCES["bsd-source"][0] + "."]
    assert found(spark, texts) == {
        0: (["BSD-2-Clause"], []), 1: (["BSD-3-Clause"], []), 2: (["MIT"], []), 3: (["MIT"], []),
        4: (["BSD-2-Clause", "MIT"], []), 5: ([], ["bsd-source"]),
    }


def test_spdx_lines(spark):
    known = {
        "MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-only": "GPL-2.0", "GPL-2.0+": "GPL-2.0", "GPL-3.0-only": "GPL-3.0",
        "GPL-3.0-or-later": "GPL-3.0", "CC-BY-4.0": "CC-BY-4.0", "CC-BY-SA-4.0": "CC-BY-SA-4.0", "CC-BY-NC-4.0": "CC-BY-NC-4.0",
    }
    texts = [f"#!/bin/sh\n# SPDX-License-Identifier: {i}\n# Copyright the authors\nset -e" for i in known]
    texts += ["/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) */", "SPDX-License-Identifier: None-Such", "SPDX-License-Identifier:"]
    licences = [f[0] for _, f in sorted(found(spark, texts).items())]
    assert licences == [[name] for name in known.values()] + [["MIT", "GPL-2.0"], [], []]


def test_standard_notices_and_usual_wordings(spark):
    grant = "# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n#\n# More."
    cases = {
        grant.format(":", "", ",", "3"): "GPL-3.0", grant.format(";", "", ";", "2"): "GPL-2.0",
        grant.format(";", "Lesser ", ";", "2.1"): "LGPL-2.1", grant.format(":", "Lesser ", ",", "3"): "LGPL-3.0",
        grant.format(":", "Affero ", ",", "3"): "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": "MPL-2.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free": "Unlicense",
        "## License\n\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": "MIT",
        "This software is released under the terms of the Apache License 2.0.": "Apache-2.0",
        "The code is available under the GNU GPL v3 or later.": "GPL-3.0", "Distributed under the BSD 3-Clause License.": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright": "GPL-2.0", "Mozilla Public License Version 2.0\n=====\n\n1. Definitions": "MPL-2.0",
        "This project is not licensed under the MIT License.": None, "The house is available under the bridge.": None,
    }
    licences = [f[0] for _, f in sorted(found(spark, list(cases)).items())]
    assert licences == [[name] if name else [] for name in cases.values()]


def test_licensors_pairs_and_headings(spark):
    isc = SENTENCES["isc-grant"][0].replace("and/or", "and")
    cases = {
        BSD2 + "\n\n3. " + ENDORSE.format("Example Inc.") + ".": ["BSD-3-Clause"],
        BSD2 + "\n\n3. " + ENDORSE.format("the University of Example") + ".": ["BSD-3-Clause"],
        BSD2 + "\n\n3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.": ["BSD-3-Clause"],
        isc + ".": ["ISC"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This crate is dual-licensed under the MIT and Apache 2.0 licenses.": ["Apache-2.0", "MIT"],
        "The tool was released under the MIT license.": ["MIT"],
        "# MIT License\n\nCopyright (c) 2020 Nobody": ["MIT"],
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0"],
        "It was sold under the bridge or the MIT license.": [],
        "You may use the name of the author to endorse a candidate.": [],
    }
    assert [sorted(f[0]) for _, f in sorted(found(spark, list(cases)).items())] == list(cases.values())


def test_odd_rows(spark):
    long = prose(1, 50_000) + ". Licensed under CC BY 4.0. Licensed under CC BY 4.0."
    texts = [None, "", "a license to sing", long]
    assert found(spark, texts, extra="licences") == {0: ([], []), 1: ([], []), 2: ([], []), 3: (["CC-BY-4.0"], [])}
    assert found(spark, []) == {}
