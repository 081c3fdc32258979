"""Command-line interface: ``python -m tastemap JOB PATH... [--setting VALUE]...``."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from tastemap import jobs, plans
from tastemap.session import start_session


def available_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in (jobs, *map(importlib.import_module, module_names))
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _setting(text: str) -> object:
    """Parse a Python literal such as a number, boolean or ``[2,3,4]``, or return the raw string."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemap", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0].replace("%", "%%"), epilog=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name != "settings":
                arg_type = str if parameter.name == "out_dir" else _setting
                subparser.add_argument(
                    option, type=arg_type, default=parameter.default, help="%(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastemap").setLevel(logging.INFO)
    options.pop("job")(start_session(), **options).show(truncate=60)


if __name__ == "__main__":
    main()
