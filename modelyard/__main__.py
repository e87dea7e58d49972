"""Run one experiment as a Spark application: `python -m modelyard --config spec.json --set data=/tables`."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from modelyard.errors import ExperimentError, OutputExistsError, SourceError, SpecError
from modelyard.plans.components import package_aliases
from modelyard.plans.experiment import run_experiment
from modelyard.plans.spec import load_spec_document, parse_session_settings
from modelyard.runtime.session import start_session


def _parse_variable(assignment: str) -> tuple[str, object]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {assignment!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run an experiment and print its metrics as JSON."
    )
    parser.add_argument(
        "--config",
        required=True,
        metavar="FILE|JSON",
        help="the spec, or the path of its file",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_variable,
        metavar="NAME=VALUE",
        help="fills ${NAME} in the spec; a value that is valid JSON is read as JSON",
    )
    parser.add_argument(
        "--alias",
        action="append",
        default=[],
        metavar="PACKAGE",
        help="lets the spec name the built-in classes as members of this package",
    )
    args = parser.parse_args(argv)
    variables = dict(args.set)
    try:
        spark = start_session(
            parse_session_settings(load_spec_document(args.config, variables))
        )
        outcome = run_experiment(
            spark, args.config, variables, package_aliases(*args.alias)
        )
    except (SpecError, SourceError, OutputExistsError, ExperimentError) as error:
        parser.exit(1, f"modelyard: {error}\n")
    print(json.dumps(outcome.metrics))


if __name__ == "__main__":
    main()
