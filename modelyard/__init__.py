"""Run, evaluate and profile machine-learning experiments on Spark."""

import sys

from pyspark import cloudpickle

from modelyard.errors import ExperimentError, OutputExistsError, SourceError, SpecError
from modelyard.operators.evaluators import AggregateEvaluator
from modelyard.operators.splitters import Splitter
from modelyard.params import Learner, Setting, Stage
from modelyard.plans.components import package_aliases
from modelyard.plans.experiment import Outcome, prepare_sides, run_experiment
from modelyard.plans.series import Series
from modelyard.plans.spec import Spec, load_spec
from modelyard.runtime.scratch import scratch_scope
from modelyard.sources.base import Reader, Writer

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "AggregateEvaluator",
    "ExperimentError",
    "Learner",
    "Outcome",
    "OutputExistsError",
    "Reader",
    "Series",
    "Setting",
    "SourceError",
    "Spec",
    "SpecError",
    "Splitter",
    "Stage",
    "Writer",
    "load_spec",
    "package_aliases",
    "prepare_sides",
    "run_experiment",
    "scratch_scope",
]
