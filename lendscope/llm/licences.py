"""Recognise licences in documents from the sentences they are made of.

Texts are cut into sentences, each is normalised and looked up among known licence
sentences, and the sequence of identifiers found is matched against ordered rules, longer
ones first; what a rule has matched no other rule can use. Built from Spark's own
functions only, one pass over the documents without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table

# Licence sentences as they are published, by identifier. Those of the GNU licences begin after
# 'This program is free software', as many texts put a name there.
SENTENCES = {
    "mit_grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit_as_is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache_grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache_copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3_grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2_grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl2_only_grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl2_grant": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl21_grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3_grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3_grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2_grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2_copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "epl1_grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2_grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2_grant_2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-2.0/",
    "unlicense_grant": "This is free and unencumbered software released into the public domain.",
    "unlicense_use": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc0_grant": "This work is dedicated to the public domain.",
}

# What a sequence of sentences means: (licence, sentence identifiers in order).
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_grant", "mit_notice", "mit_as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("Apache-2.0", ["apache_grant", "apache_copy"]),
    ("Apache-2.0", ["apache_grant"]),
    ("ISC", ["isc_grant"]),
    ("GPL-3.0-or-later", ["gpl3_grant"]),
    ("GPL-2.0-or-later", ["gpl2_grant"]),
    ("GPL-2.0-only", ["gpl2_only_grant"]),
    ("LGPL-2.0-or-later", ["lgpl2_grant"]),
    ("LGPL-2.1-or-later", ["lgpl21_grant"]),
    ("LGPL-3.0-or-later", ["lgpl3_grant"]),
    ("AGPL-3.0-or-later", ["agpl3_grant"]),
    ("MPL-2.0", ["mpl2_grant", "mpl2_copy"]),
    ("MPL-2.0", ["mpl2_grant"]),
    ("EPL-1.0", ["epl1_grant"]),
    ("EPL-2.0", ["epl2_grant"]),
    ("EPL-2.0", ["epl2_grant_2"]),
    ("Unlicense", ["unlicense_grant", "unlicense_use"]),
    ("Unlicense", ["unlicense_grant"]),
    ("CC0-1.0", ["cc0_grant"]),
]

# What licences are called in one-line notices such as 'Released under the MIT License.', by SPDX identifier.
NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
}
VERBS = ["Licensed", "Released", "Distributed", "Published", "Available"]
# Identifiers that tags still use although they have newer names.
OLD_IDENTIFIERS = {"AGPL-3.0": "AGPL-3.0-only", "GPL-2.0": "GPL-2.0-only", "GPL-2.0+": "GPL-2.0-or-later", "GPL-3.0": "GPL-3.0-only",
                   "GPL-3.0+": "GPL-3.0-or-later", "LGPL-2.1": "LGPL-2.1-only", "LGPL-2.1+": "LGPL-2.1-or-later",
                   "LGPL-3.0": "LGPL-3.0-only", "LGPL-3.0+": "LGPL-3.0-or-later"}
TAG = "SPDX-License-Identifier"


def known_licences() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """All sentences and rules: the published notices, one-line notices and tags in source files."""
    sentences, rules = dict(SENTENCES), list(RULES)
    tagged = {n: n for n in [*NAMES, *[licence for licence, _ in RULES], *OLD_IDENTIFIERS.values()]} | OLD_IDENTIFIERS
    notices = {f"named_{licence}_{verb}_{i}": (licence, f"{verb} under the {name}") for licence, names in NAMES.items()
               for verb in VERBS for i, name in enumerate(names)}
    notices |= {f"tagged_{tag.replace('+', '_or_later')}": (licence, f"{TAG} {tag.replace('+', ' plus')}") for tag, licence in tagged.items()}
    sentences |= {name: sentence for name, (_, sentence) in notices.items()}
    return sentences, rules + [(licence, [name]) for name, (licence, _) in notices.items()]


# Replaced one after the other in a lower-case sentence. Each is a plain pattern without alternatives inside a
# repetition, which long runs of signs would take through as many nested calls.
PLAIN_WORDS = [
    (r"https?:", " "),  # addresses are quoted with either protocol
    (r"[^0-9a-z]+", " "),
    (r"^ | $", ""),
    (r"^(this|the) [a-z]+ is (licensed|released|distributed|published|available) under ", "$2 under "),
    (r"^(licensed|released|distributed|published|available) under ((the|an?) )?", "$1 under the "),
    (r"^([a-z]+ under the .*) see (the )?((accompanying )?file )?(license|licence|copying)( .*)?$", "$1"),
]
# Most BSD texts name their own holder here, often with a stop in the name.
HOLDER = r"(?i)\bneither\W+the\W+names?\W+of\W(?s:.{1,200}?)\Wnor\W+the\W+names\W+of\W+(?:its|their|the|any|other)\W+contributors\b"


def normalised(sentence: str) -> str:
    """Lower-case words with single spaces, as the scan makes them."""
    sentence = sentence.lower()
    for pattern, new in PLAIN_WORDS:
        sentence = re.sub(pattern, new.replace("$", "\\"), sentence)
    return sentence


def _telling_words(known: list[str]) -> list[str]:
    """A few words of which every known sentence has at least one."""
    left, chosen = [set(s.split()) for s in known], []
    while left:
        word = min({w for s in left for w in s}, key=lambda w: (len(w) < 5, -sum(w in s for s in left), w))
        chosen.append(word)
        left = [s for s in left if word not in s]
    return chosen


def _sentences(text: Column, openings: list[str]) -> Column:
    """Sentences end at a stop before white space, at a blank line, and where a known one starts a line.

    Lines with comment signs only are blank. 'Software;' ends a sentence too, and 'v.' does not. Each licence of a tag
    is a sentence of its own.
    """
    starts = "|".join(sorted({r"\W+".join(re.findall(r"\w+", s)[:9]) for s in openings}
                             | {rf"(?:th(?:is|e)\s+\w+\s+is\s+available|(?:th(?:is|e)\s+\w+\s+is\s+)?(?:{'|'.join(VERBS[:-1])}))\s+under\s"}))
    text = F.regexp_replace(text, HOLDER, "Neither the name of the copyright holder nor the names of its contributors")
    text = F.regexp_replace(text, rf"(?i){TAG}:[ \t(]*([^\s,;)]+)", f"\n\n{TAG} $1\n\n")
    for _ in range(2):  # a tag of up to three licences
        text = F.regexp_replace(text, rf"({TAG} \S+)\n\n[ \t]*(?:OR|AND)[ \t(]+([^\s,;)]+)", f"$1\n\n{TAG}  $2\n\n")
        text = F.regexp_replace(text, f"{TAG}  ", f"{TAG} ")
    text = F.regexp_replace(text, rf"({TAG} [^\s+]+)\+", "$1 plus")
    return F.split(text, rf"(?<=[.!?:]|(?i:software;))(?<!\s[vV]\.)\s+|\n[\s*/#;]*\n|\n(?=[^\p{{L}}\p{{N}}\n]*(?i:{starts}))")


def scan_licences(docs: DataFrame, text_column: str = "text", sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Add what the text says about licences, in the order in which it says it.

    ``licences``: (licence, sentence) per matched rule, ``sentence`` being the number of its first
    sentence within the text, from 0. ``unmatched``: identifiers of licence sentences that no rule
    explains, with their numbers. Both are empty for texts without licence sentences, missing and
    empty ones included. Columns of these names that the documents have already are replaced.

    Licence sentences count as neighbours whatever stands between them, such as a copyright line.
    """
    openings = list((sentences or SENTENCES).values())
    if sentences is None or rules is None:
        sentences, rules = known_licences()
    known = {normalised(s): name for name, s in sentences.items()}
    lookup = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    lengths = sorted({len(s) for s in known})

    def recognised(sentence: Column, number: Column) -> Column:
        plain = reduce(lambda text, step: F.regexp_replace(text, *step), PLAIN_WORDS, F.lower(sentence))
        return F.when(F.length(sentence) >= lengths[0] - len("the "), F.concat(lookup[plain], F.lit("@"), number.cast("string")))

    # The sequence as text, each entry ' name@number '; a matched run becomes ' =licence@number '.
    found = F.filter(F.transform(_sentences(F.col(text_column), openings), recognised), lambda x: x.isNotNull())
    # Only texts with a telling word can hold a known sentence; the others need no cutting.
    lowered = F.lower(text_column)
    telling = reduce(lambda a, b: a | b, [lowered.contains(w) for w in _telling_words(list(known))])
    found = F.when(telling, found)
    sequence = F.concat(F.lit(" "), F.array_join(F.coalesce(found, F.array().cast("array<string>")), "  "), F.lit(" "))
    for licence, names in sorted(rules, key=lambda rule: -len(rule[1])):
        pattern = " " + "  ".join(f"{re.escape(n)}@{'([0-9]+)' if i == 0 else '[0-9]+'}" for i, n in enumerate(names)) + " "
        sequence = F.regexp_replace(sequence, pattern, f" ={licence}@$1 ")
    words = F.filter(F.split("_sequence", " +"), lambda x: x != "")
    entry = lambda x, name: F.struct(F.regexp_replace(F.substring_index(x, "@", 1), "^=", "").alias(name),
                                     F.substring_index(x, "@", -1).cast("int").alias("sentence"))
    return (docs.withColumn("_sequence", sequence)
            .withColumn("licences", F.transform(F.filter(words, lambda x: x.startswith("=")), lambda x: entry(x, "licence")))
            .withColumn("unmatched", F.transform(F.filter(words, lambda x: ~x.startswith("=")), lambda x: entry(x, "name")))
            .drop("_sequence"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document names, and licence sentences that no rule explains."""
    return scan_licences(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licences").alias("n_licences"), "licences", "unmatched")
