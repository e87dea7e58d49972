"""Resolve the class names in a spec and build configured components."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Mapping
from types import ModuleType
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import SparkSession

from modelyard.operators import (
    categories,
    columns,
    counting_models,
    evaluators,
    scaling,
    sparse,
    splitters,
)
from modelyard.operators.clusters import SphericalKMeans
from modelyard.operators.embeddings import ContextEmbedder
from modelyard.operators.factorization import RatingFactorizer
from modelyard.operators.formula import FormulaEncoder
from modelyard.operators.projection import SignedPCA
from modelyard.operators.svm import SparseLinearSVC
from modelyard.operators.terms import BagVectorizer
from modelyard.operators.text import TermCounter, WordTokenizer
from modelyard.params import DEFAULT_SEED, Configurable, sql_expression, sql_expressions
from modelyard.sources.sparse_text import SparseLineParser, SparseTextReader
from modelyard.sources.tables import SparkReader, SparkWriter

_BUILT_IN_CLASSES = (
    SparkReader,
    SparkWriter,
    SparseTextReader,
    SparseLineParser,
    splitters.RandomSplitter,
    splitters.KeyedSplitter,
    columns.ColumnRenamer,
    columns.ColumnSelector,
    columns.RowFilter,
    columns.Materializer,
    columns.KeyPartitioner,
    columns.Confidence,
    columns.WideTableAssembler,
    categories.FrequencyIndexer,
    categories.IndexDecoder,
    categories.IndicatorEncoder,
    FormulaEncoder,
    scaling.Standardizer,
    scaling.GapFiller,
    SignedPCA,
    SphericalKMeans,
    WordTokenizer,
    TermCounter,
    BagVectorizer,
    ContextEmbedder,
    RatingFactorizer,
    SparseLinearSVC,
    sparse.SlotCompactor,
    sparse.PresenceSelector,
    counting_models.TokenNaiveBayes,
    counting_models.MajorityClassifier,
    evaluators.ClassificationQuality,
    evaluators.RegressionQuality,
    evaluators.RankingQuality,
    evaluators.Silhouette,
)
BUILT_IN_COMPONENTS = {component.__name__: component for component in _BUILT_IN_CLASSES}

# Class names used by older specs, mapped to their current names.
_LEGACY_ALIASES = {
    "OneHotEncoderEstimator": "OneHotEncoder",
    "EpilepticSeizureRecognitionTransformer": "WideTableAssembler",
}

# MLlib parameters with no default. If a class declares any parameter in a group, at least one must be set.
_REQUIRED_PARAM_GROUPS = [
    ("inputCol", "inputCols"),
    ("splits", "splitsArray"),
    *(
        (name,)
        for name in (
            "bucketLength",
            "formula",
            "k",
            "layers",
            "scalingVec",
            "size",
            "statement",
        )
    ),
]


def package_aliases(*packages: str) -> dict[str, type]:
    """Return a `components` mapping that aliases the built-in classes under `packages`, so JVM specs run unchanged."""
    classes = {
        **BUILT_IN_COMPONENTS,
        **{
            alias: BUILT_IN_COMPONENTS[name]
            for alias, name in _LEGACY_ALIASES.items()
            if name in BUILT_IN_COMPONENTS
        },
    }
    return {
        f"{package}.{name}": component_class
        for package in packages
        for name, component_class in classes.items()
    }


def resolve_class(classname: str, components: Mapping[str, type] | None = None) -> type:
    """Resolve a class name from the caller's `components`, then as an import path, then from the built-in classes.

    MLlib JVM class names map to their `pyspark.ml` equivalents. Built-in classes match by unqualified name only, so
    they never mask a class that is missing from the import path. Use `package_aliases` to add qualified names.
    """
    if components and classname in components:
        return components[classname]
    package, _, name = classname.rpartition(".")
    name = _LEGACY_ALIASES.get(name, name)
    module = (
        _try_import(package.replace("org.apache.spark.ml", "pyspark.ml", 1))
        if package
        else None
    )
    component_class = (
        getattr(module, name, None) if package else BUILT_IN_COMPONENTS.get(name)
    )
    if not isinstance(component_class, type):
        raise LookupError(f"unknown class {classname!r}")
    return component_class


def _try_import(module_name: str) -> ModuleType | None:
    """Import a module, or return None if it does not exist. Errors raised inside an existing module propagate."""
    try:
        return importlib.import_module(module_name)
    except ModuleNotFoundError as error:
        if f"{module_name}.".startswith(f"{error.name}."):
            return None
        raise


def configure(component_class: type, parameters: Mapping[str, Any]) -> Any:
    """Instantiate a component and run all parameter validation that does not require data."""
    if issubclass(component_class, JavaParams):
        return _configure_mllib(component_class(), parameters)
    component = component_class(**parameters)
    if isinstance(component, Configurable):
        component.validate()
        for param, value in component.extractParamMap().items():
            if value and param.typeConverter in (sql_expression, sql_expressions):
                for expression in [value] if isinstance(value, str) else value:
                    _check_syntax(
                        param.name, _get_sql_parser().parseExpression, expression
                    )
    return component


def _get_sql_parser() -> JavaObject:
    return SparkSession.active()._jsparkSession.sessionState().sqlParser()


def _check_syntax(param_name: str, parse: Callable[[str], object], sql: str) -> None:
    try:
        parse(sql)
    except ParseException as error:
        raise ValueError(
            f"parameter {param_name!r} is not valid SQL: {error}"
        ) from error


def _configure_mllib(
    component: JavaParams, parameters: Mapping[str, Any]
) -> JavaParams:
    # PySpark's default seed is a string hash, which varies between processes.
    seed_params = {"seed": DEFAULT_SEED} if component.hasParam("seed") else {}
    # Set parameters individually because PySpark's constructors omit some, such as a tree's thresholds.
    for name, value in {**seed_params, **parameters}.items():
        if not component.hasParam(name):
            raise TypeError(f"{type(component).__name__} has no parameter {name!r}")
        try:
            component.set(component.getParam(name), value)
        except TypeError as error:
            raise TypeError(f"parameter {name!r}: {error}") from error
    for group in _REQUIRED_PARAM_GROUPS:
        param_names = list(filter(component.hasParam, group))
        if param_names and not any(map(component.isDefined, param_names)):
            raise TypeError(
                f"{type(component).__name__} needs a value for {' or '.join(param_names)}"
            )
    if isinstance(component, SQLTransformer):
        _check_syntax(
            "statement", _get_sql_parser().parsePlan, component.getStatement()
        )
    # Copying transfers the parameters to the JVM, where MLlib validates their ranges.
    return component.copy()
