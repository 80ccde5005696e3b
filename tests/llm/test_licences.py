import random
import textwrap

from pyspark.sql import functions as F

from lendscope.llm.licences import RULES, SENTENCES, scan_licences
from tests.llm.support import frame, prose

WARRANTY = """

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
NOTICES = [
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""" + WARRANTY),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""" + WARRANTY),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""" + WARRANTY),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""" + WARRANTY),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/

"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Example Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""),
]


def test_whole_published_notices(spark):
    texts = [notice for _, notice in NOTICES] + [textwrap.indent(notice, " * ", lambda _: True) for _, notice in NOTICES]
    rows = scan_licences(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[x["licence"] for x in r["licences"]] for r in rows] == [[name] for name, _ in NOTICES] * 2
    assert not any(r["unmatched"] for r in rows)


def test_every_rule_in_running_text(spark):
    rng = random.Random(6)
    texts = []
    for n, (_, names) in enumerate(RULES):
        licence = "\n".join(SENTENCES[name] for name in names)
        before = prose(rng, 8) + ("\n" if n % 2 else ".\n\n")
        texts.append(before + (licence if n % 3 else textwrap.fill(licence, 70, subsequent_indent=" * ").upper()) + "\n\n" + prose(rng, 5))
    got = {r["doc_id"]: r for r in scan_licences(frame(spark, texts)).collect()}
    assert [[x["licence"] for x in got[i + 1]["licences"]] for i in range(len(RULES))] == [[name] for name, _ in RULES]
    assert all(not r["unmatched"] for r in got.values())


def test_order_numbers_and_leftovers(spark):
    text = ("First. Released under the MIT License.\n" + SENTENCES["bsd_source"] + "\nCopyright someone. "
            + SENTENCES["mit_grant"] + " Copyright. " + SENTENCES["mit_notice"] + " Licensed under CC BY 4.0.")
    row = scan_licences(frame(spark, [text])).first()
    assert [tuple(x) for x in row["licences"]] == [("MIT", 1), ("MIT", 4), ("CC-BY-4.0", 7)]
    assert [tuple(x) for x in row["unmatched"]] == [("bsd_source", 2)]


def test_odd_rows(spark):
    texts = [None, "", "licence", "Licensed under CC BY 4.0." * 2, "x" * 100_000 + ". Licensed under CC BY 4.0.", "=MIT@3 mit_name@1"]
    docs = frame(spark, texts + texts, [1, 2, 3, 4, 5, 6] * 2).withColumn("licences", F.lit("clash"))
    rows = [(r["doc_id"], len(r["licences"]), len(r["unmatched"])) for r in scan_licences(docs).collect()]
    assert sorted(rows) == sorted([(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 1, 0), (6, 0, 0)] * 2)
    assert scan_licences(frame(spark, [])).count() == 0


def test_tags_and_one_line_notices(spark):
    cases = [
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause)\nimport os", ["GPL-2.0-or-later", "BSD-3-Clause"]),
        ("/* SPDX-License-Identifier: Apache-2.0 OR MIT OR ISC */", ["Apache-2.0", "MIT", "ISC"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("Text first.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
        ("Released under MIT.", ["MIT"]),
        ("The book is available under the counter.", []),
    ]
    rows = scan_licences(frame(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [[x["licence"] for x in r["licences"]] for r in rows] == [expected for _, expected in cases]


def test_long_runs_of_signs_and_texts_without_latin_letters(spark):
    notice = "\n\nLicensed under the MIT License.\n\n"
    texts = ["-" * 1_000_000 + notice, notice + "\u6587\u5b57\u3002" * 300_000, notice + "* " * 500_000, notice + "\n" * 1_000_000 + "x",
             "https:" * 200_000 + notice]
    rows = scan_licences(frame(spark, texts)).collect()
    assert [[x["licence"] for x in r["licences"]] for r in rows] == [["MIT"]] * len(texts)
