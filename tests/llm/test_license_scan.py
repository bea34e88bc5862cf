"""Licences on small made-up files: own notices, nearest ancestors, odd rows."""

from tracksift.llm.license_scan import scan_licenses

MIT, GPL = "Released under the MIT License.", "this work is licensed under the GNU General Public License, version 3"


def test_notices_and_inheritance(spark):
    rows = [
        ("LICENSE", MIT), ("a/LICENSE.txt", "About\n" + GPL + "\nmore"), ("a/b/x.py", "no notice"), ("a/b/y.py", MIT + "\ncode"),
        ("c/z.py", None), ("c/COPYING", "nothing known"), ("top.py", ""), (None, "lost"), ("ab/w.py", "the version of the work"),
        ("a/b/x.py", "no notice"), ("far.py", "word\n" * 20000 + "Licensed under CC BY-NC 4.0."),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "path string, text string, license string")
    got = [(r.path, r.own_license, r.license, r.inherited_from) for r in scan_licenses(df).collect()]
    assert sorted(got, key=str) == sorted([
        ("LICENSE", "MIT", "MIT", None), ("a/LICENSE.txt", "GPL-3.0", "GPL-3.0", None), ("a/b/x.py", None, "GPL-3.0", "a"),
        ("a/b/x.py", None, "GPL-3.0", "a"), ("a/b/y.py", "MIT", "MIT", None), ("c/z.py", None, "unknown", "c"),
        ("c/COPYING", None, "unknown", "c"), ("top.py", None, "MIT", ""), (None, None, None, None), ("ab/w.py", None, "MIT", ""),
        ("far.py", "CC-BY-NC-4.0", "CC-BY-NC-4.0", None),
    ], key=str)
    assert scan_licenses(df.limit(0)).count() == 0


def test_neighbours_and_table_size_change_nothing(spark):
    notices = [
        ("a.py", "Released under the MIT License by Acme."),
        ("b.py", "Copyright 2020 Jane Doe. Licensed under the Apache\n# License, Version 2.0. All rights reserved."),
    ]
    for n in (10, 20_000):
        plain = spark.range(n).selectExpr("concat(id, '.txt') path", "concat('plain words of file ', id) text")
        found = scan_licenses(spark.createDataFrame(notices, "path string, text string").union(plain)).where("own_license is not null")
        assert sorted((r.path, r.own_license, r.score) for r in found.collect()) == [("a.py", "MIT", 1.0), ("b.py", "Apache-2.0", 1.0)]


def test_versions_variants_and_tags(spark):
    want = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "LGPL-3.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nlinked with version 3 of the GNU General Public License": "AGPL-3.0",
        "SPDX-License-Identifier: Unheard-Of-9": None, "licensed under the GNU General Public License, version 7": None,
    }
    df = spark.createDataFrame([(str(i), text) for i, text in enumerate(want)], "path string, text string")
    got = {r.path: r.own_license for r in scan_licenses(df).collect()}
    assert [got[str(i)] for i in range(len(want))] == list(want.values())
