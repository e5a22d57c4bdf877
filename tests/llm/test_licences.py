"""Licence recognition on short notices and on texts without any."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lookbook.llm.licences import find_licences

MIT = """/*
 * Copyright (c) 2020 Some One
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files, to deal in the Software.
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the Software.
 */"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met.
Redistributions of source code must retain the above copyright notice.
Redistributions in binary form must reproduce the above copyright notice."""
LISTED = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright
  notice and this list
* Redistributions in binary form must reproduce the above copyright notice"""
ENDORSE = "\nThe name of the author may not be used; it may be used to endorse or promote products derived from this."

CASES = {
    "Some words.\nReleased under the MIT License.\nMore.": ["MIT"],
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSE: ["BSD-3-Clause"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "Licensed under the GNU General Public License version 2; or (at your option) any later version.": ["GPL-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Copyright 2019 Someone. All rights reserved.": ["All-Rights-Reserved"],
    "no ending\n\nLicensed under CC BY 4.0. Released under the MIT License.": ["MIT", "CC-BY"],
    "This text is CC BY-SA 4.0.": ["CC-BY-SA"],
    "Data: CC0": ["CC0-1.0"],
    "Some words. All rights\nreserved. More words.": ["All-Rights-Reserved"],
    BSD + ENDORSE.replace("endorse or promote", "endorse or\n * promote"): ["BSD-3-Clause"],
    "Licensed under the MIT License or the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    "Under the GNU General Public License version 2, or the GNU General Public License version 3 or any later version.": [
        "GPL-3.0-or-later", "GPL-2.0",
    ],
    "Under the GNU Lesser General Public License or CC BY-SA 4.0": ["LGPL", "CC-BY-SA"],
    LISTED: ["BSD-2-Clause"],
    LISTED + "\n* Neither name may be used to endorse or promote products derived from this": ["BSD-3-Clause"],
    "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
    "SPDX-License-Identifier: ISC": ["ISC"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT\nint main;": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "Released under the GPLv3.": ["GPL-3.0"],
    "Licensed under the Apache 2.0 license.": ["Apache-2.0"],
    "This project is MIT licensed.": ["MIT"],
    "License: MIT": ["MIT"],
    "Licensed under the BSD 3-Clause License.": ["BSD-3-Clause"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "The text was released into the public domain.": ["Public-Domain"],
    "Under the GNU Lesser General Public License, version 2.1 or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "The driver lost the licence after the race.": [],
    "Plain words, nothing else.": [],
    "": [],
    None: [],
}


def test_licences_of_notices(spark):
    rows = [(i, text, "old") for i, text in enumerate(CASES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    got = {r.doc_id: (r.licences, r.licensed) for r in find_licences(docs.union(docs)).collect()}
    for i, (text, expected) in enumerate(CASES.items()):
        assert got[i] == (expected, bool(expected)), text


FULL_TEXTS = Path("/usr/share/common-licenses")
OWN = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}


@pytest.mark.skipif(not FULL_TEXTS.is_dir(), reason="no licence texts on this machine")
def test_full_texts_give_their_own_licence(spark):
    rows = [(name, (FULL_TEXTS / name).read_text()) for name in OWN if (FULL_TEXTS / name).exists()]
    found = find_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {r.name: r.licences for r in found} == {name: [OWN[name]] for name, _ in rows}


def test_unknown_wording_is_reported(spark):
    docs = spark.createDataFrame([(1, "Use of this copyright work needs a letter.")], "doc_id long, text string")
    row = find_licences(docs).first()
    assert row.sentences == ["unknown"] and row.unmatched == ["unknown"] and not row.licensed


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "word " * 300_000 + ". Released under the MIT License.")], "doc_id long, text string")
    assert find_licences(docs).first().licences == ["MIT"]
    assert find_licences(docs.where(F.lit(False))).count() == 0
