from tabrisk.llm.licenses import NOTICES, NoticeIndex, scan_licences

TEXT = "Some words about boats.\n\nMore of them and nothing else to read in here.\n"
FILES = [
    ("LICENSE", NOTICES[3][1]),
    ("a/LICENSE.txt", TEXT + NOTICES[1][1]),
    ("a/b/COPYING", NOTICES[7][1] + "\n" + TEXT),
    ("a/b/c/one.py", TEXT),
    ("a/b/two.py", "# Licensed under the Apache License, Version 2.0.\n" + TEXT),
    ("a/x/y/z/three.py", None),
    ("a/x/y/z/three.py", None),
    ("ab/four.py", ""),
    ("five.py", TEXT * 20_000),
    ("b/LICENSE", "no notice in this one"),
    ("b/six.py", TEXT),
    (None, TEXT),
    (None, NOTICES[0][1]),
]


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, licence string")
    rows = scan_licences(files).collect()
    assert len(rows) == len(FILES)
    got = {r.path: (r.licence, r.origin) for r in rows if r.path}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"),
        "a/b/c/one.py": ("GPL-3.0", "a/b/COPYING"),
        "a/b/two.py": ("Apache-2.0", "a/b/two.py"),
        "a/x/y/z/three.py": ("Apache-2.0", "a/LICENSE.txt"),
        "ab/four.py": ("MIT", "LICENSE"),
        "five.py": ("MIT", "LICENSE"),
        "b/LICENSE": (None, "b/LICENSE"),
        "b/six.py": (None, "b/LICENSE"),
    }
    assert sorted(str(r.licence) for r in rows if r.path is None) == ["Apache-2.0", "None"]
    assert scan_licences(files.limit(0)).count() == 0


def test_unknown_terms_end_inheritance_and_other_files_do_not(spark):
    files = [
        ("LICENSE", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n" + TEXT),
        ("vendor/LICENSE.txt", "All rights reserved. No use without a written contract."),
        ("vendor/NOTICE", NOTICES[0][1]),
        ("vendor/deep/one.c", TEXT),
        ("lib/license.py", TEXT),
        ("lib/NOTICE", "Written by several people."),
        ("lib/two.py", TEXT),
        ("gnu/COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n" + TEXT),
        ("gnu/three.c", TEXT),
    ]
    got = {r.path: (r.licence, r.origin) for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["vendor/deep/one.c"] == (None, "vendor/LICENSE.txt")
    assert got["lib/two.py"] == got["lib/license.py"] == ("Apache-2.0", "LICENSE")
    assert got["gnu/three.c"] == ("GPL-2.0", "gnu/COPYING")


def test_skipping_by_heavy_terms_loses_nothing():
    index = NoticeIndex(NOTICES, {"license": 5, "the": 900, "of": 800, "version": 20}, 1000, 0.6)
    words = " ".join(n for _, n in NOTICES).split()
    checked = 0
    for size in (3, 6, 12):
        for at in range(0, len(words) - size, 2):
            part = " ".join(words[at : at + size])
            quick = index.closest(part)
            kept, index.anchors = index.anchors, set(index.weights)
            assert index.closest(part) == quick
            index.anchors = kept
            checked += quick is not None
    assert checked > 5
