"""Load JSON experiment specs and validate them fully before any data is read.

A spec can reference any importable class and contain arbitrary SQL, so treat it as code and only run trusted specs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from pathlib import Path
from typing import Any

from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import SparkSession

from modelyard.errors import SpecError
from modelyard.operators.execution_metrics import LEVELS
from modelyard.operators.fitting import PipelineStage
from modelyard.operators.splitters import Splitter
from modelyard.params import text_options
from modelyard.plans.components import configure, resolve_class
from modelyard.runtime.caching import STORAGE_LEVELS
from modelyard.sources.base import Reader, Writer

SpecSource = Mapping[str, Any] | str | os.PathLike

BUILT_IN_METRICS = (
    "fitTime",
    "transformTime",
    "trainCount",
    "testCount",
    "resultsFirstRowSize",
)
STAGE_LISTS = ("transformers", "preprocessors", "estimators", "postprocessors")

_ROLE_TYPES = {
    "reader": Reader,
    "writer": Writer,
    "splitter": Splitter,
    "stage": PipelineStage,
    "evaluator": Evaluator,
}
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Spec:
    """A ready-to-run experiment, loaded from JSON with `load_spec` or constructed directly in Python.

    The four stage lists differ in the data they are fitted on: `transformers` on the full dataset before the split,
    `preprocessors` and `estimators` on the training set, and `postprocessors` on the scored test set.
    """

    reader: Reader
    transformers: Sequence[PipelineStage] = ()
    splitter: Splitter | None = None
    preprocessors: Sequence[PipelineStage] = ()
    estimators: Sequence[PipelineStage] = ()
    postprocessors: Sequence[PipelineStage] = ()
    evaluators: Mapping[str, Evaluator] = field(default_factory=dict)
    results_writer: Writer | None = None
    report_writer: Writer | None = None
    profile_writer: Writer | None = None
    profile_level: str = "task"
    storage: StorageLevel = field(
        default_factory=lambda: STORAGE_LEVELS["MEMORY_AND_DISK"]
    )
    lazily: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)
    # Equal for specs that produce the same training and test sets, so a series can prepare them once.
    preparation_key: str | None = None

    def __post_init__(self) -> None:
        if conflicting_names := [
            name for name in self.evaluators if name in BUILT_IN_METRICS
        ]:
            raise SpecError(
                f"workflow.evaluators: {conflicting_names[0]!r} is the name of a built-in metric"
            )
        _validate_choice(self.profile_level, LEVELS, "metrics.spark.level")

    @property
    def writers(self) -> list[Writer]:
        return [
            writer
            for writer in (self.results_writer, self.profile_writer, self.report_writer)
            if writer
        ]

    def check_outputs(self, spark: SparkSession) -> None:
        """Raise if a writer's format is unknown, or if its target exists or an earlier writer would create it."""
        for writer in self.writers:
            writer.check_target(spark)
        targets = filter(None, (writer.target(spark) for writer in self.writers))
        for earlier, later in combinations(targets, 2):
            if f"{earlier}/".startswith(f"{later}/"):
                raise SpecError(f"two writers need {later}")


def load_spec_document(
    source: SpecSource, variables: Mapping[str, Any] | None = None
) -> dict[str, Any]:
    """Load a spec as a dict from a mapping, inline JSON or a JSON file path, substituting `${name}` placeholders."""
    if not isinstance(source, Mapping):
        is_inline = isinstance(source, str) and source.lstrip().startswith("{")
        try:
            source = json.loads(
                source if is_inline else Path(source).read_text(encoding="utf-8")
            )
        except (OSError, ValueError) as error:
            raise SpecError(
                f"the spec is neither JSON nor the path of a JSON file: {error}"
            ) from error
    return _validate_section(
        _substitute_variables(source, variables or {}),
        "spec",
        ("spark", "execution", "metrics", "workflow"),
        ("about",),
    )


def parse_session_settings(document: Mapping[str, Any]) -> dict[str, str]:
    try:
        return text_options(document["spark"])
    except TypeError as error:
        raise SpecError(f"spark: {error}") from error


def load_spec(
    source: SpecSource,
    variables: Mapping[str, Any] | None = None,
    components: Mapping[str, type] | None = None,
) -> Spec:
    """Validate a spec and build its components. Requires an active session but does not trigger a Spark job.

    `variables` supplies values for the `${name}` placeholders. `components` maps short names to custom classes.
    """
    document = load_spec_document(source, variables)
    execution = _validate_section(
        document["execution"], "execution", ("storage", "lazily")
    )
    metrics = _validate_section(
        document["metrics"], "metrics", (), ("applicative", "spark")
    )
    report = _validate_optional_section(
        metrics.get("applicative"), "metrics.applicative", ("writer",)
    )
    profile = _validate_optional_section(
        metrics.get("spark"), "metrics.spark", ("level", "writer")
    )
    workflow = _validate_section(
        document["workflow"],
        "workflow",
        ("reader", *STAGE_LISTS, "evaluators"),
        ("splitter", "writer"),
    )

    def build(node: Any, role: str, key_path: str) -> Any:
        return _build_component(node, role, key_path, components)

    def build_optional(node: Any, role: str, key_path: str) -> Any:
        return None if node is None else build(node, role, key_path)

    def build_stages(name: str) -> list[PipelineStage]:
        nodes = _validate_type(workflow[name], list, f"workflow.{name}")
        return [
            build(node, "stage", f"workflow.{name}[{index}]")
            for index, node in enumerate(nodes)
        ]

    evaluators = _validate_type(workflow["evaluators"], dict, "workflow.evaluators")
    preparation = [
        workflow.get(name)
        for name in ("reader", "transformers", "splitter", "preprocessors")
    ]
    return Spec(
        settings=parse_session_settings(document),
        storage=STORAGE_LEVELS[
            _validate_choice(
                execution["storage"], tuple(STORAGE_LEVELS), "execution.storage"
            )
        ],
        lazily=_validate_type(execution["lazily"], bool, "execution.lazily"),
        reader=build(workflow["reader"], "reader", "workflow.reader"),
        splitter=build_optional(
            workflow.get("splitter"), "splitter", "workflow.splitter"
        ),
        **{name: build_stages(name) for name in STAGE_LISTS},
        evaluators={
            name: build(node, "evaluator", f"workflow.evaluators.{name}")
            for name, node in evaluators.items()
        },
        results_writer=build_optional(
            workflow.get("writer"), "writer", "workflow.writer"
        ),
        report_writer=build_optional(
            report.get("writer"), "writer", "metrics.applicative.writer"
        ),
        profile_writer=build_optional(
            profile.get("writer"), "writer", "metrics.spark.writer"
        ),
        profile_level=profile.get("level", "task"),
        preparation_key=json.dumps(
            [document["spark"], execution, preparation], sort_keys=True, default=repr
        ),
    )


def _build_component(
    node: Any, role: str, key_path: str, components: Mapping[str, type] | None
) -> Any:
    node = _validate_section(node, key_path, ("classname",), ("parameters",))
    classname = _validate_type(node["classname"], str, f"{key_path}.classname")
    parameters = _validate_type(
        node.get("parameters", {}), dict, f"{key_path}.parameters"
    )
    try:
        component_class = resolve_class(classname, components)
        if not issubclass(component_class, _ROLE_TYPES[role]):
            raise TypeError(f"{classname} is no {role}")
        if null_params := [name for name, value in parameters.items() if value is None]:
            raise TypeError(f"parameter {null_params[0]!r} is null")
        return configure(component_class, parameters)
    except (LookupError, TypeError, ValueError, IllegalArgumentException) as error:
        raise SpecError(f"{key_path}: {error}") from error


def _substitute_variables(node: Any, variables: Mapping[str, Any]) -> Any:
    """Recursively substitute placeholders in string values. A standalone placeholder keeps the variable's type."""

    def resolve_variable(match: re.Match) -> Any:
        if match[1] not in variables:
            raise SpecError(f"no value was given for {match[0]}")
        value = variables[match[1]]
        return os.fspath(value) if isinstance(value, os.PathLike) else value

    if isinstance(node, Mapping):
        return {
            key: _substitute_variables(child, variables) for key, child in node.items()
        }
    if isinstance(node, (list, tuple)):
        return [_substitute_variables(child, variables) for child in node]
    if not isinstance(node, str):
        return node
    full_match = _PLACEHOLDER.fullmatch(node)
    return (
        resolve_variable(full_match)
        if full_match
        else _PLACEHOLDER.sub(lambda match: str(resolve_variable(match)), node)
    )


def _validate_section(
    node: Any, key_path: str, required: Sequence[str], optional: Sequence[str] = ()
) -> dict[str, Any]:
    _validate_type(node, dict, key_path)
    if missing := [key for key in required if node.get(key) is None]:
        raise SpecError(f"{key_path}: missing {', '.join(missing)}")
    if unknown := [key for key in node if key not in (*required, *optional)]:
        raise SpecError(f"{key_path}: unknown key {unknown[0]!r}")
    return node


def _validate_optional_section(
    node: Any, key_path: str, required: Sequence[str]
) -> dict[str, Any]:
    return {} if node is None else _validate_section(node, key_path, required)


def _validate_type(node: Any, expected_type: type, key_path: str) -> Any:
    if not isinstance(node, expected_type):
        raise SpecError(f"{key_path}: expected {expected_type.__name__}, got {node!r}")
    return node


def _validate_choice(node: Any, choices: Sequence[str], key_path: str) -> str:
    if node not in choices:
        raise SpecError(
            f"{key_path}: unknown level {node!r}; use one of {', '.join(choices)}"
        )
    return node
