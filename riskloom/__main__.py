"""CLI entry point: ``python -m riskloom list`` and ``python -m riskloom run QUERY DATA_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from riskloom.catalog import QUERIES, get_description, accepts_output_dir
from riskloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it is for")
    run_parser = subparsers.add_parser(
        "run", help="run one query on a folder of raw logs"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("data_dir", help="the folder with the txn_*.parquet tables")
    run_parser.add_argument(
        "--output-dir", help="where a stored job keeps its outputs and resumes from"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{get_description(query)}")
        return

    query = QUERIES[args.query]
    if args.output_dir and not accepts_output_dir(query):
        parser.error(f"{args.query} stores no outputs; use --save to keep its result")
    dirs = [args.data_dir, args.output_dir] if args.output_dir else [args.data_dir]
    result = query(build_session(f"riskloom {args.query}"), *dirs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
