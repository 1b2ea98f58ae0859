"""The command-line job on text files."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from connscope import cli
from made_up import record_line


def test_options():
    args = cli.parse_args(["-k", "3", "--relDifWSSSE", "0.05", "--initMode", "Random", "a,b", "c"])
    assert args.k == 3 and args.relDifWSSSE == 0.05 and args.numIterations == 10
    assert cli.INIT_MODES[args.initMode] == "random" and cli._paths(args.inputs) == ["a", "b", "c"]


def test_job_on_a_folder(spark, tmp_path, capsys):
    folder = tmp_path / "capture"
    folder.mkdir()
    # Made-up records for the test: three well-separated groups and one bad line.
    rows = [record_line(duration=d, service=s, src_bytes=b, label=lab)
            for d, s, b, lab in [(0, "http", 100, "normal."), (1, "http", 120, "normal."),
                                 (0, "smtp", 9000, "smurf."), (2, "smtp", 9100, "smurf."),
                                 (0, "ftp", 50000, "neptune."), (3, "ftp", 50100, "neptune.")] * 3]
    (folder / "day 1").mkdir()
    (folder / "part-00000").write_text("\n".join(rows[:9] + ["oops"]) + "\n")
    (folder / "day 1" / "part-00000").write_text("\n".join(rows[9:]) + "\n")
    assert cli.main(["-k", "2", "--kMax", "3", "--out", str(tmp_path / "out"), folder.as_uri()]) == 0
    out = capsys.readouterr().out
    assert "points: 18" in out and "label: 3 values" in out
    assert (tmp_path / "out" / "sweep").is_dir() and (tmp_path / "out" / "quarantine").is_dir()


def test_documented_command_starts():
    done = subprocess.run([sys.executable, "-m", "connscope.cli", "--help"], env={}, capture_output=True, text=True,
                          cwd=Path(__file__).parents[1])
    assert done.returncode == 0 and "--relDifWSSSE" in done.stdout
