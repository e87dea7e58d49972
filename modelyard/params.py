"""Base classes for components configured with keyword arguments, like `pyspark.ml` stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import SimpleNamespace
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

DEFAULT_SEED = 42

# A component's parameter values, exposed as attributes.
Settings = SimpleNamespace

_REQUIRED = object()

text = TypeConverters.toString
to_string_list = TypeConverters.toListString
to_int = TypeConverters.toInt
number = TypeConverters.toFloat
numbers = TypeConverters.toListFloat
to_bool = TypeConverters.toBoolean


def positive_integer(value: Any) -> int:
    if to_int(value) < 1:
        raise TypeError(f"{value!r} is not positive")
    return to_int(value)


def sql_expression(value: Any) -> str:
    """Convert a value to a SQL expression string. Its syntax is validated when a spec is loaded."""
    return text(value)


def sql_expressions(value: Any) -> list[str]:
    return to_string_list(value)


def one_of(*choices: str) -> Callable[[Any], str]:
    def validate_choice(value: Any) -> str:
        if value not in choices:
            raise TypeError(f"{value!r} is not one of {', '.join(choices)}")
        return value

    return validate_choice


def text_options(value: Any) -> dict[str, str]:
    """Convert a flat mapping to string options, formatting booleans and numbers as Spark expects."""
    if not isinstance(value, Mapping) or not all(
        isinstance(item, (str, int, float)) for item in value.values()
    ):
        raise TypeError("expected an object whose values are text, numbers or booleans")
    return {
        key: str(item).lower() if isinstance(item, bool) else str(item)
        for key, item in value.items()
    }


class Setting(Param):
    """A `Param` named after the class attribute it is assigned to. It is required unless it has a default."""

    def __init__(
        self, doc: str, type_converter: Callable[[Any], Any], default: Any = _REQUIRED
    ) -> None:
        super().__init__(Params._dummy(), "", doc, type_converter)
        self.required = default is _REQUIRED
        self.default = None if self.required else default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Configurable(Params):
    """Accepts its `Setting`s as keyword arguments and rejects unknown, missing or incorrectly typed ones."""

    def __init__(self, **values: Any) -> None:
        super().__init__()
        declared = {
            param.name: param for param in self.params if isinstance(param, Setting)
        }
        if unknown := sorted(set(values) - set(declared)):
            raise TypeError(
                f"{type(self).__name__} has no parameter {unknown[0]!r}; it takes {sorted(declared)}"
            )
        self._setDefault(
            **{
                name: param.default
                for name, param in declared.items()
                if not param.required
            }
        )
        self._set(**values)
        # When loading a saved stage, Spark instantiates it without arguments and sets its parameters afterwards.
        if values:
            self.validate()

    @property
    def settings(self) -> Settings:
        """The current value of every parameter, by name."""
        values = {
            param.name: self.getOrDefault(param) if self.isDefined(param) else None
            for param in self.params
        }
        required = [
            param.name
            for param in self.params
            if isinstance(param, Setting) and param.required
        ]
        if missing := [name for name in required if values[name] is None]:
            raise TypeError(
                f"{type(self).__name__} needs a value for {', '.join(missing)}"
            )
        return Settings(**values)

    def validate(self) -> None:
        """Raise an error if parameters are missing or inconsistent. Does not read any data."""
        self._check(self.settings)

    def _check(self, settings: Settings) -> None:
        """Override to raise `ValueError` for values that have the correct type but are invalid."""


class Stage(Configurable, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers that require no fitting. Subclasses implement `_transform`."""


class Learner(Configurable, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for estimators. Subclasses implement `_fit`, which returns a transformer."""
