"""Reading lines from text files: paths, globs, folders of part files, gzip."""

from __future__ import annotations

import gzip

from connscope.sources.text import read_line_folder, read_lines


def test_folder_of_part_files(spark, tmp_path):
    root = tmp_path / "capture"
    (root / "00").mkdir(parents=True)
    (root / "00" / "part-00000").write_text("a,b\n\nlast\n")
    with gzip.open(root / "00" / "part-00001.gz", "wt") as f:
        f.write("zipped line\r\nnext\n")
    (root / "00" / "_SUCCESS").write_text("")
    (root / "notes.txt").write_text("not a part file\n")
    rows = sorted((r["source"], r["line"]) for r in read_line_folder(spark, str(root)).collect())
    assert rows == sorted([("00/part-00000", "a,b"), ("00/part-00000", ""), ("00/part-00000", "last"),
                           ("00/part-00001", "zipped line\r"), ("00/part-00001", "next")])


def test_list_of_paths(spark, tmp_path):
    a, b = tmp_path / "a.txt", tmp_path / "b.txt"
    a.write_text("1\n2\n")
    b.write_text("3\n")
    rows = read_lines(spark, [str(a), str(b)], root=str(tmp_path)).collect()
    assert sorted((r["source"], r["line"]) for r in rows) == [("a.txt", "1"), ("a.txt", "2"), ("b.txt", "3")]


def test_file_names_come_back_as_written(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "part-0 x+%41").write_text("one\n")
    for folder in (str(tmp_path), tmp_path.as_uri()):
        assert [r["source"] for r in read_line_folder(spark, folder).collect()] == ["a b/part-0 x+%41"]
