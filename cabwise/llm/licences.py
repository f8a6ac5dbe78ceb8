"""Licence scans: known licence sentences, then ordered rules over their sequence.

A text is cut into sentences and each is normalised to its lower-case words.
Known sentences become identifiers.  The rules are tried in order on a text's
identifier sequence; a matched run is taken out, so a long licence is not
reported again as the shorter one that its sentences also spell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

GPL_NOTICE = "you can redistribute it and/or modify it under the terms of the GNU General Public License version {} as published by the Free Software Foundation"
#: Identifier and wording of the known sentences; case, punctuation and line breaks don't matter.
SENTENCES = {
    "mit-named": ["MIT License", "The MIT License (MIT)", "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "apache-named": ["Apache License Version 2.0, January 2004", "Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "apache-grant": ['Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache-condition": ["you may not use this file except in compliance with the License"],
    "gpl2-named": [GPL_NOTICE.format(2), "GNU General Public License Version 2, June 1991", "This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "gpl3-named": [GPL_NOTICE.format(3), "GNU General Public License Version 3, 29 June 2007", "This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "by-named": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "by-sa-named": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "by-nc-named": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "isc-named": ["SPDX-License-Identifier: ISC"],
    "bsd2-named": ["SPDX-License-Identifier: BSD-2-Clause"],
    "bsd3-named": ["SPDX-License-Identifier: BSD-3-Clause"],
    "lgpl2.1-named": ["GNU Lesser General Public License Version 2.1, February 1999", *(f"SPDX-License-Identifier: LGPL-2.1{e}" for e in ("", "-only", "-or-later"))],
    "lgpl3-named": ["GNU Lesser General Public License Version 3, 29 June 2007", *(f"SPDX-License-Identifier: LGPL-3.0{e}" for e in ("", "-only", "-or-later"))],
    "agpl3-named": ["GNU Affero General Public License Version 3, 19 November 2007", *(f"SPDX-License-Identifier: AGPL-3.0{e}" for e in ("", "-only", "-or-later"))],
    # The notice goes on with "v. 2.0.", where the sentence is cut.
    "mpl-named": ["This Source Code Form is subject to the terms of the Mozilla Public License, v", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "cc0-named": ["CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense-named": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl-grant": [f"you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation" for name in ("Lesser", "Library")],
    "agpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    **{f"version-{v}": [f"{e}version {v} of the License{l}" for e, l in (("", ""), ("either ", ", or (at your option) any later version"), ("either ", ", or any later version"))] for v in ("2", "2.1", "3")},
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "isc-grant": [f"Permission to use, copy, modify, {a} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies" for a in ("and/or", "and")],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
}
#: The sentence on endorsement names its own licensor, and "Example Inc." may cut it in two.
ENDORSE = (
    r"^(?:neither the |nor the |the )names? of .*may (?:not )?be used to endorse or promote products derived from this software"
    r" without specific prior written permission$"
)

#: Licence and the identifiers that spell it, most specific first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-grant", "apache-condition"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-named"]),
    ("Apache-2.0", ["apache-grant"]),
    ("GPL-2.0", ["gpl2-named"]),
    ("GPL-3.0", ["gpl3-named"]),
    ("CC-BY-NC-4.0", ["by-nc-named"]),
    ("CC-BY-SA-4.0", ["by-sa-named"]),
    ("CC-BY-4.0", ["by-named"]),
    ("GPL-2.0", ["gpl-grant", "version-2"]),
    ("GPL-3.0", ["gpl-grant", "version-3"]),
    ("LGPL-2.0", ["lgpl-grant", "version-2"]),
    ("LGPL-2.1", ["lgpl-grant", "version-2.1"]),
    ("LGPL-3.0", ["lgpl-grant", "version-3"]),
    ("AGPL-3.0", ["agpl-grant", "version-3"]),
    ("LGPL-2.1", ["lgpl2.1-named"]),
    ("LGPL-3.0", ["lgpl3-named"]),
    ("AGPL-3.0", ["agpl3-named"]),
    ("MPL-2.0", ["mpl-named"]),
    ("CC0-1.0", ["cc0-named"]),
    ("Unlicense", ["unlicense-named"]),
    ("ISC", ["isc-named"]),
    ("BSD-2-Clause", ["bsd2-named"]),
    ("BSD-3-Clause", ["bsd3-named"]),
]

#: Names of licences in statements such as "This project is licensed under the MIT License - see
#: the LICENSE file for details", normalised and without the words of FILLER.
NAMES = {
    "mit-named": ["mit", "mit mit", "expat"],
    "apache-named": ["apache 2 0", "apache 2", "asl 2 0"],
    "gpl2-named": ["gnu general public 2", "gnu general public 2 0", "gnu gpl 2", "gnu gpl 2 0", "gpl 2", "gpl 2 0"],
    "gpl3-named": ["gnu general public 3", "gnu general public 3 0", "gnu gpl 3", "gnu gpl 3 0", "gpl 3", "gpl 3 0"],
    "lgpl2.1-named": ["gnu lesser general public 2 1", "gnu lgpl 2 1", "lgpl 2 1"],
    "lgpl3-named": ["gnu lesser general public 3", "gnu lesser general public 3 0", "gnu lgpl 3", "gnu lgpl 3 0", "lgpl 3", "lgpl 3 0"],
    "agpl3-named": ["gnu affero general public 3", "gnu affero general public 3 0", "gnu agpl 3", "gnu agpl 3 0", "agpl 3", "agpl 3 0"],
    "mpl-named": ["mozilla public 2 0", "mozilla public 2", "mpl 2 0", "mpl 2"],
    "isc-named": ["isc"],
    "bsd2-named": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "bsd3-named": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    "by-named": ["cc by 4 0", "creative commons attribution 4 0", "creative commons attribution 4 0 international"],
    "by-sa-named": ["cc by sa 4 0", "creative commons attribution sharealike 4 0", "creative commons attribution sharealike 4 0 international"],
    "by-nc-named": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0", "creative commons attribution noncommercial 4 0 international"],
    "cc0-named": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero 1 0"],
    "unlicense-named": ["unlicense"],
}
#: A statement's subject and verb, the licence, and where to read it.
STATEMENT = (
    r"^(?:(?:this|the|all|our|these) (?:[\p{L}\p{N}]+ ){1,4}?(?:is|are|was|were|has been|have been) |it is )?(?:free software |dual )?(?:licensed|released|distributed|available|made available|published|provided)"
    r" under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?(.+?)"
    r"(?: (?:or|and) (?:at your option )?(?:any )?(?:later|newer)(?: version)?| only| at your option)?(?: (?:see|as found|which|a copy|for|found in|in the) .*)?$"
)
FILLER = r"\b(?:either of|either|both|licen[sc]es?|version|the|v(?=\d))\b ?|\bv(?=\d)"
#: The notice by which an author, named in between, gives a work to the public.
WAIVER = r"^to the extent possible under law .+ waived all copyright and related or neighbou?ring rights to "

#: One licence of an SPDX line, which ends with the line and not at its colon.
SPDX = r"SPDX-License-Identifier:[^\w\n]*([\w.+-]+)"
#: What joins the licences of an SPDX line.
SPDX_JOIN = r"(?<=SPDX-License-Identifier:[^\n]{0,200})\s(?:OR|AND|WITH)\s"

#: A sentence ends at its mark (list numbers such as "1." aside), at an empty line, or before "either version".
SENTENCE_END = r"(?<!(?:^|\s)\d{1,2})[.!?;:][^\p{L}\p{N}\s]*(?:\s+|$)|,[^\p{L}\p{N}]+(?=either[^\p{L}\p{N}]+version\s)|,?\s+and\s*\n(?=\s*\n)|\n\s*\n"


def normalised(sentence: Column) -> Column:
    """Lower-case words of a sentence, separated by single spaces, without a leading list number."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, r"^\d{1,2} ", "")


def stated(words: Column) -> Column:
    """Identifiers of the licences that a normalised sentence names in usual words, or null."""
    names = F.create_map(*(F.lit(part) for name, spelled in NAMES.items() for n in spelled for part in (n, name)))
    listed = F.split(F.regexp_replace(F.regexp_extract(words, STATEMENT, 1), FILLER, ""), " (?:or|and) ")
    found = F.transform(listed, lambda name: F.try_element_at(names, F.trim(name)))
    usual = F.when(F.rlike(words, F.lit(WAIVER)), F.array(F.lit("cc0-named"))).when(F.forall(found, lambda i: i.isNotNull()), found)
    endorses = F.contains(words, F.lit("endorse")) & F.rlike(words, F.lit(ENDORSE))
    return F.when(endorses, F.array(F.lit("bsd-endorse"))).when(F.contains(words, F.lit("under ")), usual)


def sentence_ids(text: Column | str, sentences: dict[str, list[str]] = SENTENCES) -> Column:
    """Identifiers of a text's known sentences, in order; empty for null.

    A known sentence also counts on the last line of a piece whose earlier
    lines, such as headings or table rows, have no end mark.
    """
    known = F.create_map(*(
        part for name, wordings in sentences.items() for w in wordings for part in (normalised(F.lit(w)), F.array(F.lit(name)))
    ))
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    apart = F.regexp_replace(F.regexp_replace(text, SPDX_JOIN, "\n\nSPDX-License-Identifier: "), SPDX, "\n\nSPDX-License-Identifier $1\n\n")
    pieces = F.split(F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), apart).otherwise(text), SENTENCE_END)
    known_as = lambda words: F.coalesce(F.try_element_at(known, words), stated(words))
    words = F.transform(pieces, lambda s: F.struct(
        normalised(s).alias("all"), F.when(F.contains(s, F.lit("\n")), normalised(F.substring_index(s, "\n", -1))).alias("last")
    ))
    return F.flatten(F.array_compact(F.transform(words, lambda w: F.coalesce(known_as(w["all"]), known_as(w["last"])))))


def match_rules(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Struct of ``licences`` (in the order of the rules) and ``rest``, identifiers that no rule took."""
    spelled = F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in run)).alias("run")) for name, run in rules
    ))
    start = F.struct(
        F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("rest"),
        F.array().cast("array<string>").alias("licences"),
    )
    return F.aggregate(spelled, start, lambda acc, rule: F.struct(
        F.replace(acc["rest"], rule["run"], F.lit("")).alias("rest"),
        F.when(F.contains(acc["rest"], rule["run"]), F.array_append(acc["licences"], rule["name"])).otherwise(acc["licences"]).alias("licences"),
    ))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, licences, sentences, unmatched`` of every document.

    ``licences`` is empty where no rule matches, ``sentences`` lists the known
    sentences in order, and ``unmatched`` those outside every matched rule.
    """
    found = docs.select("doc_id", sentence_ids(text).alias("sentences"))
    matched = found.select("*", match_rules(F.col("sentences")).alias("found"))
    return matched.select(
        "doc_id", F.array_distinct("found.licences").alias("licences"), "sentences",
        F.array_compact(F.transform(F.split("found.rest", "[<>]+"), lambda i: F.when(i != "", i))).alias("unmatched"),
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(read_table(spark, tables, "documents"))
