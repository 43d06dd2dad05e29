"""Text-file corpora: names, hidden files, empty files, line breaks, several paths."""

from __future__ import annotations

import gzip
import os

from corpus_search.plans import file_jobs
from corpus_search.sources import files


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_file_corpus_cases(spark, scratch):
    root = os.path.join(scratch, "corpus")
    write(f"{root}/a/one.txt", "﻿one\r\ntwo\rthree\n".encode())
    write(f"{root}/a/empty.txt", b"")
    write(f"{root}/a/_SUCCESS", b"")
    write(f"{root}/a/.hidden", b"secret words")
    write(f"{root}/a/a b%+.txt", b"plus name")
    write(f"{root}/b/one.txt", b"two again")
    write(f"{root}/b/bad.txt", b"a\xffb")
    write(f"{root}/b/z.txt.gz", gzip.compress(b"zipped words"))
    paths = [f"{root}/a", f"{root}/b"]
    docs = sorted(r.doc_id for r in files.read_corpus_documents(spark, paths).collect())
    assert docs == ["a b%+.txt", "bad.txt", "empty.txt", "one.txt", "z.txt.gz"]
    counts = {(r.term, r.doc_id): r.cnt for r in file_jobs.file_term_counts(spark, paths).collect()}
    assert counts[("two", "one.txt")] == 2
    assert counts[("three", "one.txt")] == 1
    assert counts[("plus", "a b%+.txt")] == 1
    assert counts[("�", "bad.txt")] == 1
    assert counts[("zipped", "z.txt.gz")] == 1
    assert not any(doc == "empty.txt" or term == "secret" for term, doc in counts)
    index = {(r.term, r.doc_id): r.tfidf for r in file_jobs.file_index(spark, paths).collect()}
    # N = 5 documents (the empty file counts); 'two' is in one document: idf = log10(1 + 5).
    assert abs(index[("two", "one.txt")] - (1 + 0.30103) * 0.778151) < 1e-5


def read_folder(folder):
    text = ""
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                text += f.read()
    return text


def test_command_line_pipeline_reproduces_saved_ranking(spark, scratch):
    from corpus_search.plans import cli

    def words(**counts):
        return " ".join(w for w, n in counts.items() for _ in range(n))
    root = os.path.join(scratch, "golden")
    write(f"{root}/cp.html", words(alpha=1, beta=1, gamma=2, delta=4).encode())
    write(f"{root}/lcet10.txt", words(alpha=37, beta=42, gamma=44, delta=54).encode())
    write(f"{root}/plrabn12.txt", words(alpha=1, beta=1).encode())
    for i in range(1, 6):
        write(f"{root}/f{i}.txt", b"filler")
    out = os.path.join(scratch, "out")
    cli.build_index(spark, [root], f"{out}/tf", f"{out}/index")
    cli.search(spark, f"{out}/index", "alpha beta", f"{out}/scores")
    assert read_folder(f"{out}/scores") == (
        "cp.html\t0.9542425094393249\nlcet10.txt\t2.4769516218371557\nplrabn12.txt\t0.9542425094393249\n")
    cli.rank_scores(spark, f"{out}/scores", f"{out}/ranking")
    assert read_folder(f"{out}/ranking") == (
        "lcet10.txt\t2.4769516218371557\ncp.html\t0.9542425094393249\nplrabn12.txt\t0.9542425094393249\n")
    import pytest
    with pytest.raises(FileExistsError):
        cli.rank_scores(spark, f"{out}/scores", f"{out}/ranking")


def test_only_the_mark_at_the_start_of_a_file_is_dropped(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\ufeffone\n\ufefftwo\n", encoding="utf-8")
    assert sorted(r.term for r in file_jobs.file_tokens(spark, str(tmp_path)).collect()) == ["one", "two", "\ufeff"]
