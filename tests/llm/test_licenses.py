"""Notices are recognised in varied wording, and directories pass theirs down."""

from __future__ import annotations

from ovenflow.llm.licenses import scan_licenses

#: Made up for the test.
FILES = {
    "a/LICENSE": ("Some title\nReleased under the MIT License.", "MIT", "notice", None),
    "a/x.txt": ("plain text", "MIT", "directory", "a"),
    "a/b/c/y.txt": (None, "MIT", "directory", "a"),
    "a/b/d/COPYING": ("This program is licensed under the GNU General Public License, version 3.", "GPL-3.0", "notice", None),
    "a/b/d/e/z.txt": ("", "GPL-3.0", "directory", "a/b/d"),
    "ab/x.txt": ("the licence plate of a car was lost near the old stone bridge", None, None, None),
    "a/own.txt": ("long text " * 30_000 + "\nLicensed under the Apache License, Version 2.0.\nmore", "Apache-2.0", "notice", None),
    "top.txt": ("x. Licensed under CC BY-NC 4.0. y", "CC-BY-NC-4.0", "notice", None),
}


def test_notices_and_directories(spark):
    rows = [(p, v[0], "old") for p, v in FILES.items()] + [("a/x.txt", "plain text", "old"), (None, "Released under the MIT License.", "old")]
    files = spark.createDataFrame(rows, "path string, text string, license string")
    got = scan_licenses(files).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = FILES[r["path"]][1:] if r["path"] else (None, None, None)
        assert (r["license"], r["origin"], r["inherited_from"]) == expected, r
    assert scan_licenses(files.limit(0)).collect() == []
