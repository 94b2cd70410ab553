"""Licences as real files and pages state them."""

import os

import pytest

from heliofeed.llm import licences

MIT = """MIT License

Copyright (c) 2024 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
#
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
#{name}
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
# AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
BSD_NAME = """
# 3. Neither the name of Example Inc. nor the names of its contributors may be
#    used to endorse or promote products derived from this software without
#    specific prior written permission.
#"""
ISC = """Copyright 2024 Example Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
GNU = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
"""
STATED = {
    MIT: ["MIT"],
    BSD_2.format(name=""): ["BSD-2-Clause"],
    BSD_2.format(name=BSD_NAME): ["BSD-3-Clause"],
    ISC: ["ISC"],
    GNU.format("", 2): ["GPL-2.0"],
    GNU.format("", 3): ["GPL-3.0"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1"],
    GNU.format("Affero ", 3): ["AGPL-3.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Released under CC0 1.0 Universal.": ["CC0-1.0"],
    "This file is released under the MIT License.": ["MIT"],
    "This work is licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
    "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: GPL-2.0-or-later\n": ["GPL-2.0"],
    "This file is not licensed under the MIT License.": [],
    "The MIT License is older than the Apache License, Version 2.0.": [],
}
#: Whole licence texts, where the system has them.
TEXTS = "/usr/share/common-licenses"
WHOLE = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
         "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licences.find_licences(docs).orderBy("doc_id").collect()]


def test_usual_notices_and_wrapped_texts(spark):
    assert dict(zip(STATED, found(spark, STATED))) == STATED


@pytest.mark.skipif(not os.path.isdir(TEXTS), reason="no licence texts on this system")
def test_whole_licence_texts(spark):
    names = [n for n in WHOLE if os.path.isfile(f"{TEXTS}/{n}")]
    assert found(spark, [open(f"{TEXTS}/{n}").read() for n in names]) == [[WHOLE[n]] for n in names]


def test_short_statements_links_and_their_negations(spark):
    texts = {
        "Name: tool\nLicense: MIT\nAuthor: someone": ["MIT"],
        "# License: Apache 2.0": ["Apache-2.0"],
        "License: not MIT": [],
        "This project is MIT licensed.": ["MIT"],
        "This project is not MIT licensed.": [],
        "We read their license. MIT researchers wrote it.": [],
        '<a rel="license" href="https://creativecommons.org/licenses/by/4.0/">some rights</a>': ["CC-BY-4.0"],
        "See the license at http://creativecommons.org/licenses/by-nc-sa/3.0/.": ["CC-BY-NC-SA-3.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Not distributed under the zlib license, but a license of our own.": [],
        "Released under the zlib license.": ["Zlib"],
        "Altered source versions must be plainly marked as such, and must not be\nmisrepresented as being the original software.": ["Zlib"],
        "Eclipse Public License - v 2.0\n\n  THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS": ["EPL-2.0"],
        "made available under the terms of the Eclipse Public License v1.0": ["EPL-1.0"],
        "It is not licensed under the Eclipse Public License 2.0.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert {text: got[i] for i, text in enumerate(texts)} == texts
