"""Command-line entry point for the whole clustering job.

    python -m connscope.cli -k 10 [--numIterations 10] [--relDifWSSSE 0.01]
        [--initMode Parallel|Random] [--kMax K] [--out DIR] [--partFiles] <input> [<input> ...]

An input is a file, a glob, a comma-separated list of them, or a folder (whose
``part-*`` files are read, gzip included).  The job prints each dictionary
under its cardinality, the number of points and one row per fit (k, WSSSE,
fit seconds), and stores the same tables under ``--out`` (default: a new
folder under the session's checkpoint folder).
"""

from __future__ import annotations

import argparse
import sys

INIT_MODES = {"Parallel": "parallel", "Random": "random"}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="connscope", description="k-means sweep over raw connection records")
    parser.add_argument("-k", "--k", type=int, required=True, help="first k of the sweep")
    parser.add_argument("--numIterations", type=int, default=10, help="iterations per fit")
    parser.add_argument("--relDifWSSSE", type=float, default=0.01,
                        help="stop once the relative change in WSSSE is at most this")
    parser.add_argument("--initMode", choices=sorted(INIT_MODES), default="Parallel",
                        help="seeding: Parallel (k-means||) or Random")
    parser.add_argument("--kMax", type=int, default=None, help="last k to fit, inclusive")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--out", default=None, help="folder for the job's tables, none of which may exist there yet")
    parser.add_argument("--partFiles", action="store_true",
                        help="the one input is a folder of part-* files (else found out from the path)")
    parser.add_argument("inputs", nargs="+", help="files, globs, comma-separated lists or a folder")
    return parser.parse_args(argv)


def _paths(inputs: list[str]) -> list[str]:
    return [p for item in inputs for p in item.split(",") if p]


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from connscope.plans.job import run_job
    from connscope.sources.storage import is_folder
    from connscope.sources.text import read_line_folder, read_lines

    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("connscope cluster job").getOrCreate()
    paths = _paths(args.inputs)
    folder = len(paths) == 1 and (args.partFiles or is_folder(spark, paths[0]))
    lines = read_line_folder(spark, paths[0]) if folder else read_lines(spark, paths)
    result = run_job(spark, lines, args.k, max_iter=args.numIterations,
                     threshold=args.relDifWSSSE, init=INIT_MODES[args.initMode],
                     k_max=args.kMax, seed=args.seed, out_dir=args.out)
    for name in ("protocol_type", "service", "flag", "label"):
        listing = result.dictionaries.where(f"column_name = '{name}'").orderBy("code")
        rows = listing.collect()
        print(f"\n{name}: {rows[0]['cardinality'] if rows else 0} values")
        for r in rows:
            print(f"  {r['code']}\t{r['value']}")
    print(f"\npoints: {result.points}")
    print(f"sweep ended: {result.sweep.stop_reason}\n")
    print("k\tWSSSE\tfit seconds")
    for k, cost, seconds in result.sweep.fits:
        print(f"{k}\t{cost!r}\t{seconds:.3f}")
    print(f"\ntables written under {result.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
