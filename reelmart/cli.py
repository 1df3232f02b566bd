"""Command-line interface: `python -m reelmart JOB ARGUMENTS`, with one subcommand per job."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from types import ModuleType, UnionType

from reelmart import plans, streaming
from reelmart.session import create_session


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs in the `jobs` and `listings` modules of `plans` and `streaming`, by name."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    job_modules = [
        name for name in module_names if name.endswith(".jobs") or ".listings." in name
    ]
    return collect_module_jobs(map(importlib.import_module, job_modules))


def collect_module_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build the parser, with required job parameters as positionals and the rest as options."""
    parser = argparse.ArgumentParser(prog="reelmart")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                options.update(default=parameter.default, help="default: %(default)s")
                subparser.add_argument(flag, **options)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job, master, num_rows, output_path = (
        args.pop(name) for name in ("job", "master", "show", "save")
    )
    result = job(create_session(master), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=150)


def _argument_options(annotation: type) -> dict[str, object]:
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argument_options(typing.get_args(annotation)[0])}
    if typing.get_origin(annotation) is Mapping:
        return {"type": _properties, "metavar": "FILE"}
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _properties(path: str) -> dict[str, str]:
    """Read `key=value` properties from a file, so that passwords stay off the command line."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
