import random

import pytest

from tradebook.llm.license_texts import NOTICES, SHORT_FORMS
from tradebook.llm.licenses import Notices, find_licenses


def words_of(text):
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def shingles(text, size):
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_notices_are_found_where_their_shingles_are(table):
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(9999)}" for _ in range(n)]
    rows, names = [(-1, None), (-2, "")], {}
    for i in range(400):
        name, notice = NOTICES[i % len(NOTICES)]
        words = notice.upper().split() if i % 2 else notice.split()
        if i % 3 == 0 and len(words) > 4:
            words[rng.choice([0, -1, rng.randrange(len(words))])] = "another"
        text = " ".join(fresh(rng.randrange(90)) + words + fresh(rng.randrange(90)))
        rows.append((i, text))
        for other, form in NOTICES:
            size = min(5, len(words_of(form)))
            wanted = shingles(form, size)
            if 100 * len(wanted & shingles(text, size)) // len(wanted) >= 80:
                names.setdefault(i, set()).add(other)
    docs = table("documents", rows).selectExpr("*", "1 AS license", "2 AS found")
    got = {}
    for r in find_licenses(docs, NOTICES).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert got == names and len(names) > 300
    assert find_licenses(table("documents", [])).count() == 0


@pytest.mark.parametrize(
    "text, licence",
    [
        ("Licensed under the MIT License.", "MIT"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("It is distributed under the terms of the GNU General Public License, version 2.", "GPL-2.0"),
        ("You can use it under the GNU Lesser General Public License v3 or later", "LGPL-3.0"),
        ("available under the ISC license", "ISC"),
        ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
         "publish, use, compile, sell, or distribute this software, either in source code form or as a binary, for any "
         "purpose, commercial or non-commercial, and by any means", "Unlicense"),
    ],
)
def test_usual_wordings(text, licence):
    for around in ("{}", "some words before {} and after it"):
        assert [f["license"] for f in Notices().find(around.format(text).encode())] == [licence]


def test_every_wording_names_one_licence():
    notices = Notices()
    for name, text in NOTICES + SHORT_FORMS:
        assert {f["license"] for f in notices.find(text.encode())} == {name}, text


def test_plain_prose_names_none_and_very_long_texts_are_read_whole():
    notices = Notices()
    prose = b"Under the terms of the contract the general public may visit the source of the river with or without a guide. "
    assert notices.find(prose * 20_000) == []
    found = notices.find(prose * 20_000 + b"Released under the BSD 3-Clause License")
    assert [f["license"] for f in found] == ["BSD"] and found[0]["first_word"] > 400_000
