"""Listing logs: latest version by modification time, deletes, hidden files, repeated rows."""

from __future__ import annotations

import datetime as dt

from corpus_search.sources import listing

SCHEMA = ("version_id long, corpus_id long, path string, file_name string, content string, size_bytes long, "
          "change_kind string, modified_at timestamp, listed_at timestamp")


def test_snapshot_and_exclusions(spark):
    t = dt.datetime(2026, 4, 1)
    day = dt.timedelta(days=1)
    rows = [
        # a.txt: a late row (listed last) carries an older version; the newer one must win.
        (1, 1, "/c/a.txt", "a.txt", "new", 3, "modify", t + day, t + day),
        (2, 1, "/c/a.txt", "a.txt", "old", 3, "add", t, t + 5 * day),
        (1, 1, "/c/a.txt", "a.txt", "new", 3, "modify", t + day, t + day),
        # b.txt: added, then deleted.
        (3, 1, "/c/b.txt", "b.txt", "x", 1, "add", t, t),
        (4, 1, "/c/b.txt", "b.txt", None, None, "delete", t + day, t + day),
        # equal times: the larger version id wins.
        (5, 1, "/c/e.txt", "e.txt", "", 0, "add", t, t),
        (6, 1, "/c/e.txt", "e.txt", None, None, "modify", t, t),
        (7, 1, "/c/_SUCCESS", "_SUCCESS", "", 0, "add", t, t),
        (8, 1, "/c/.hidden", ".hidden", "x", 1, "add", t, t),
        (9, 1, "/c/f.txt", "f.txt", "", 0, "add", t, t),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    snap = {r.path: (r.version_id, r.content_missing) for r in listing.snapshot(frame).collect()}
    assert snap == {"/c/a.txt": (1, False), "/c/e.txt": (6, True), "/c/f.txt": (9, False)}
    excluded = {r.path: r.reason for r in listing.excluded_files(frame).collect()}
    assert excluded == {"/c/b.txt": "deleted", "/c/e.txt": "unreadable", "/c/_SUCCESS": "hidden",
                        "/c/.hidden": "hidden", "/c/f.txt": "empty"}
