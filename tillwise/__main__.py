"""Command line: `python -m tillwise JOB --data DIR --as-of SATURDAY [...]`, or without a job to list them all."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from tillwise.config import RunConfig
from tillwise.jobs import JOBS
from tillwise.session import build_session
from tillwise.sources.versions import write_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", help="folder of the raw Parquet tables")
    parser.add_argument(
        "--options",
        default="{}",
        help="the job's own arguments: a JSON object, or a file holding one",
    )
    parser.add_argument(
        "--result",
        help="store the returned rows here as Parquet, instead of showing the first few",
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the Saturday that closes the data"
    )
    parser.add_argument("--panel-weeks", type=int, help="weeks in the member panel")
    parser.add_argument("--seed", type=int)
    parser.add_argument(
        "--campaign",
        type=int,
        help="the campaign to plan or audit; by default the newest",
    )
    parser.add_argument(
        "--extract-dir", help="folder with one subfolder of delimited files per feed"
    )
    parser.add_argument(
        "--output-dir", help="folder for the tables and files that the job publishes"
    )
    parser.add_argument(
        "--loaded-dir",
        help="output folder of a weekly load, to read conformed tables from",
    )
    parser.add_argument(
        "--store-dir",
        help="output folder of append_receipts, to read the till tables from",
    )
    parser.add_argument(
        "--scores-dir",
        help="output folder of cf_recommend, to rank offers by its scores",
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="replace protected outputs and redo finished stages",
    )
    parser.add_argument(
        "--stop-on-failure", action="store_true", help="stop when a data check fails"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    if args.data is None or args.as_of is None:
        parser.error("--data and --as-of are required to run a job")

    config_args = {field.name: getattr(args, field.name) for field in fields(RunConfig)}
    try:
        config = RunConfig(
            **{name: value for name, value in config_args.items() if value is not None}
        )
        is_inline_json = args.options.lstrip().startswith("{")
        options = json.loads(
            args.options if is_inline_json else Path(args.options).read_text()
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    result_df = JOBS[args.job](
        build_session(f"tillwise {args.job}"), args.data, config, **options
    )
    if args.result:
        write_table(
            result_df,
            args.result,
            mode="overwrite" if config.force else "errorifexists",
        )
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
