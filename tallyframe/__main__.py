"""Command line: ``python -m tallyframe JOB INPUT_DIR OUTPUT_DIR``.

Runs one named job on the tables in INPUT_DIR and writes its result to
OUTPUT_DIR; ``python -m tallyframe --list`` prints the job names.
``python -m tallyframe land TABLE TEXT_PATH TABLES_DIR`` first writes raw
text files (score sheets, ISD-Lite station files, reports) as the landed
table TABLE in TABLES_DIR.
"""

from __future__ import annotations

import argparse

from tallyframe.plans.named import job_names, job_summary, run_named_job
from tallyframe.session import build_session
from tallyframe.sources.text import land_text_files


def _session(args):
    return build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the named job (or land text files)."""
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    parser.add_argument(
        "words", nargs="*", help="JOB INPUT_DIR OUTPUT_DIR, or land TABLE TEXT_PATH TABLES_DIR"
    )
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument(
        "--shuffle-partitions", type=int, default=None,
        help="initial shuffle partitions; about the largest shuffled volume over 128 MB",
    )
    args = parser.parse_args(argv)
    if args.list or not args.words:
        for name in job_names():
            print(f"{name:36s} {job_summary(name)}")
        return
    if args.words[0] == "land":
        if len(args.words) != 4:
            parser.error("land needs TABLE TEXT_PATH TABLES_DIR")
        _, table, text_path, tables_dir = args.words
        written = land_text_files(_session(args), text_path, tables_dir, table)
        print(f"land: wrote {written.count()} lines to {tables_dir}/{table}.parquet")
        return
    if len(args.words) != 3:
        parser.error("a job needs JOB INPUT_DIR OUTPUT_DIR")
    job, input_dir, output_dir = args.words
    result = run_named_job(_session(args), job, input_dir, output_dir)
    print(f"{job}: wrote {result.count()} rows to {output_dir}")


if __name__ == "__main__":
    main()
