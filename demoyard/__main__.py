"""Command-line entry point: `python -m demoyard JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args, get_origin

from demoyard.errors import DemoyardError
from demoyard.jobs import Jobs, discover_jobs
from demoyard.session import build_session


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for an optional job parameter."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if get_origin(parameter.annotation) is Sequence:
        return {"nargs": "+", "default": parameter.default}
    is_int = int in (parameter.annotation, *get_args(parameter.annotation))
    return {"type": int if is_int else str, "default": parameter.default}


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Keyword-only parameters are Python-only."""
    parser = argparse.ArgumentParser(
        prog="demoyard", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        command.add_argument(
            "--save", help="a new folder for the result; else its start is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named in `argv`. `jobs` defaults to the result of `discover_jobs`."""
    options = vars(build_parser(jobs or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("demoyard").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except DemoyardError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
