"""Run one job from the command line: `python -m lotledger JOB --data-dir IN --output-dir OUT`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from lotledger.plans import (
    deliveries,
    estimates,
    history,
    learning,
    markets,
    networks,
    quality,
    ranking,
    reports,
    steps,
    streams,
)
from lotledger.policy import Policy
from lotledger.session import build_session
from lotledger.sources.reports import replace_table

_JOB_MODULES = (
    reports,
    ranking,
    deliveries,
    quality,
    markets,
    history,
    streams,
    networks,
    estimates,
    learning,
    steps,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _read_policy(path: str) -> Policy:
    try:
        return Policy.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:32}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="lotledger",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data-dir", required=True, help="folder with the feeds or tables"
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder for the job's own tables and for `result`",
    )
    parser.add_argument(
        "--policy",
        type=_read_policy,
        help="JSON file with the policy settings to change",
    )
    parser.add_argument("--input-format", choices=["csv", "parquet"])
    parser.add_argument("--output-format", choices=["csv", "parquet"])
    parser.add_argument(
        "--uncapped", action="store_true", help="land all rows of every feed"
    )
    parser.add_argument(
        "--only",
        nargs="+",
        metavar="VALUE",
        help="replace just these ZIPs or neighborhood ids",
    )
    parser.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options["output_dir"]
    job_params = inspect.signature(JOBS[job_name]).parameters
    if "output_dir" not in job_params:
        del options["output_dir"]
    for option in options.keys() - job_params.keys():
        parser.error(f"{job_name} takes no --{option.replace('_', '-')}")

    path = f"{output_dir}/result"
    result = replace_table(JOBS[job_name](build_session(), **options), path)
    print(f"{job_name}: {result.count()} rows in {path}")


if __name__ == "__main__":
    main()
