"""Command-line interface that takes a job name, input path and options. Lists the jobs when run without arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Mapping, Sequence

from creditloom.jobs import SECTIONS
from creditloom.session import build_session


def _get_job_summary(job) -> str:
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def _format_job_list(sections: Mapping[str, Sequence[Callable]]) -> str:
    lines = []
    for section, jobs in sections.items():
        lines.append(f"\n{section}")
        for job in jobs:
            lines += textwrap.wrap(
                f"  {job.__name__:37}{_get_job_summary(job)}",
                120,
                subsequent_indent=" " * 39,
            )
    return "\n".join(lines)


def _build_job_parser(job, program: str) -> argparse.ArgumentParser:
    """Expose the job's keyword parameters as options. Non-string values are parsed as JSON, such as 5 or '["dti"]'."""
    parser = argparse.ArgumentParser(
        f"{program} {job.__name__}",
        description=inspect.getdoc(job),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    _, input_param, *parameters = inspect.signature(job).parameters.values()
    parser.add_argument(input_param.name, help="where the input lies")
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=str if parameter.annotation.startswith("str") else json.loads,
            default=argparse.SUPPRESS,
            help=textwrap.shorten(f"default: {json.dumps(parameter.default)}", 90),
        )
    parser.add_argument(
        "--result",
        help="new Parquet path for the job's result; without it the first rows are shown",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    return parser


def main(
    argv: Sequence[str],
    sections: Mapping[str, Sequence[Callable]] = SECTIONS,
    program: str = "creditloom",
) -> int:
    jobs = {job.__name__: job for section in sections.values() for job in section}
    if not argv or argv[0] not in jobs:
        print(
            f"Usage: python -m {program} JOB DATA_DIR [--option VALUE ...]",
            _format_job_list(sections),
            sep="\n",
        )
        return 0 if set(argv) <= {"-h", "--help"} else 2
    job = jobs[argv[0]]
    options = vars(_build_job_parser(job, program).parse_args(argv[1:]))
    result_path = options.pop("result")
    local_cores = options.pop("local_cores")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    result = job(build_session(local_cores), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(30, truncate=60)
    return 0
