"""Find licences in documents by their sentences.

Texts are cut into sentences, which lose case, punctuation and line breaks.
Known licence sentences then stand for an identifier each, and a licence is
found where the identifiers of a text follow each other as its rule says.  All
of it is column expressions on one row: nothing is shuffled or joined.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a notice of one sentence begins, once it is plain; all of these read "under".
NOTICE = (
    "^(?:this (?:work|project|software|file|program|document|text) is |all content is )?"
    "(?:(?:licensed|released|distributed|available|published) under|spdx license identifier) (?:the |a |an )?"
)

# Names of licences in such notices, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
}
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

AS_IS_BSD = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
SOURCE_AND_BINARY = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Sentences of licence texts in their order.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
""",
    "BSD-2-Clause": SOURCE_AND_BINARY + AS_IS_BSD,
    "BSD-3-Clause": SOURCE_AND_BINARY
    + """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
    + AS_IS_BSD,
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
""",
    "Unlicense": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
""",
}

# Every known sentence has one of these; texts without any are not cut up.
SIGNAL = "(?i) under |licen[cs]e|permission|redistribut|free software|public domain|as is|anyone is free"
# A full stop or its like, an empty line, or a line that claims copyright.
SENTENCE_END = (
    r"(?<=[.!?;:])(?<! v[.])\s+(?:\d+[.]\s+)?|\n[ \t*#/;-]*(?=\n)"
    r"|(?im:^[ \t*#/;-]*copyright (?:\(c\)|\u00a9|\d)[^\n]*)"
)


def plain_sentence(sentence: str) -> str:
    words = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(NOTICE, "under ", words.replace("licence", "license"))


def sentences(text: str) -> list[str]:
    return [plain for s in re.split(SENTENCE_END, text) if (plain := plain_sentence(s))]


def licence_rules() -> list[tuple[str, list[str]]]:
    """Each rule's licence and its sentences in order."""
    names = [(licence, name) for licence, own in NAMES.items() for name in own]
    rules = [(licence, sentences(text)) for licence, text in TEXTS.items()]
    for short, long in GNU.items():
        for version in GNU_VERSIONS[short]:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            names += [(licence, f"{long}, version {version}"), (licence, f"{long} v{version}"), (licence, licence)]
            names += [(licence, f"{licence}-only"), (licence, f"{licence}-or-later"), (licence, f"{short}v{version}")]
            rules.append((licence, sentences(GNU_NOTICE.format(name=long, version=version))))
    for short, long in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            licence = f"CC-{short}-{version}"
            names += [(licence, f"CC {short} {version}"), (licence, f"Creative Commons {long} {version} International License")]
            names += [(licence, f"Creative Commons {long} {version} License")]
    return rules + [(licence, sentences(f"Licensed under {name}.")) for licence, name in names]


def plain(sentence: Column) -> Column:
    """:func:`plain_sentence` as a column expression."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(F.replace(words, F.lit("licence"), F.lit("license")), NOTICE, "under ")


def licences(text: Column | str) -> Column:
    """Identifiers of the licences found in a text, in alphabetical order.

    A sentence may run over several lines; a line is also tried by itself, as
    the one before it may lack a full stop.  Unknown sentences between known
    ones do not part them.  A null or empty text has no licences.
    """
    text = F.col(text) if isinstance(text, str) else text
    rules = licence_rules()
    known = {s: str(i) for i, s in enumerate(dict.fromkeys(s for _, own in rules for s in own))}
    number = F.from_json(F.lit(json.dumps(known)), "map<string, string>")
    orders = [{"order": f" {' '.join(known[s] for s in own)} ", "licence": licence} for licence, own in rules]
    table = F.from_json(F.lit(json.dumps(orders)), "array<struct<order: string, licence: string>>")
    lines = F.flatten(
        F.transform(
            F.split(text, SENTENCE_END),
            lambda s: F.when(F.contains(s, F.lit("\n")), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)),
        )
    )
    found = F.filter(F.transform(F.filter(lines, lambda s: F.rlike(s, F.lit(SIGNAL))), plain), lambda s: s.isin(list(known)))
    order = F.concat(F.lit(" "), F.array_join(F.transform(found, lambda s: number[s]), " "), F.lit(" "))
    # The lambda's variable holds the order, which would else be found anew for each rule.
    rules_met = F.transform(F.array(order), lambda own: F.filter(table, lambda r: F.contains(own, r["order"])))
    matched = F.transform(F.flatten(rules_met), lambda r: r["licence"])
    none = F.array().cast("array<string>")
    return F.when(F.rlike(text, F.lit(SIGNAL)), F.array_sort(F.array_distinct(matched))).otherwise(none)


def with_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with the licences found in ``text`` in a column ``licences``.

    Rows and other columns pass unchanged, repeated rows too; a column that is
    already named ``licences`` is replaced.
    """
    return docs.withColumn("licences", licences("text"))
