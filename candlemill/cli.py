"""Command-line interface for the batch job."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from candlemill.errors import CandlemillError
from candlemill.plans.config import load_job_config
from candlemill.plans.late_files import reprocess_late_files
from candlemill.plans.report_job import ReportJob
from candlemill.runtime import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as a line of JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        config = load_job_config(args.config, args.base)
        result = args.command(ReportJob(build_session(), config), args)
    except CandlemillError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result, default=str))
    return 0


def _run(job: ReportJob, args: argparse.Namespace) -> dict:
    """Report all pending days and record them."""
    return asdict(job.run(args.clock, args.through))


def _plan(job: ReportJob, args: argparse.Namespace) -> dict:
    """Show the days that a run would read, and write nothing."""
    days = job.plan(args.clock, args.through).orderBy("source_date").collect()
    return {
        "lookback": [day.source_date for day in days if day.is_lookback],
        "report": [day.source_date for day in days if not day.is_lookback],
    }


def _reprocess_late(job: ReportJob, args: argparse.Namespace) -> dict:
    """Republish the rows that rest on files which came after their day was recorded."""
    return {"report_rows": reprocess_late_files(job, args.clock).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Daily price reports from minute bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC).isoformat()
    for name, command in {
        "run": _run,
        "plan": _plan,
        "reprocess-late": _reprocess_late,
    }.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("config", help="a TOML, JSON or YAML file")
        subparser.add_argument(
            "--base", help="where relative paths start (default: the file's folder)"
        )
        subparser.add_argument(
            "--clock", type=utc_time, default=now, help="the run's time (default: now)"
        )
        if command is not _reprocess_late:
            subparser.add_argument(
                "--through",
                type=date.fromisoformat,
                help="the last day (default: by lag_days)",
            )
    return parser


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp to naive UTC, truncated to seconds to match the ledger. Assume UTC if no zone is given."""
    parsed = datetime.fromisoformat(text)
    return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).replace(
        tzinfo=None, microsecond=0
    )
