"""Run a resumable series of experiments with shared data preparation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.experiment import TrainTestData, prepare_sides, train_and_report
from modelyard.plans.reports import REPORT_SCHEMA, read_report, report_writer
from modelyard.plans.spec import Spec, SpecSource, load_spec
from modelyard.runtime import files
from modelyard.runtime.frames import create_literal_table, union_by_name
from modelyard.runtime.scratch import scratch_scope
from modelyard.runtime.session import map_concurrently

_REPORT = "report"


@dataclass(frozen=True)
class _Run:
    name: str
    spec: Spec
    attempt: str


@dataclass(frozen=True)
class Series:
    """A single spec run with multiple sets of variables.

    `runs` maps each run's name to its variables. Each run writes to an attempt folder under `<folder>/<name>`, which
    the spec's writers can reference as `${output}`. The report is always written to the `report` subfolder.
    Attempts that are not marked as finished are ignored, so partial output is never read.
    """

    spec: SpecSource
    runs: Mapping[str, Mapping[str, Any]]
    folder: str
    components: Mapping[str, type] | None = None

    def run(
        self, spark: SparkSession, max_runs: int | None = None, parallelism: int = 1
    ) -> list[str]:
        """Execute the pending runs, or only the first `max_runs` of them, and return their names.

        All specs are validated first. Runs with the same preparation share their training and test sets, and up to
        `parallelism` of them train concurrently. Leave it at 1 when the reported timings matter.
        """
        validated_runs = [
            self._check(name, variables) for name, variables in self.runs.items()
        ]
        finished_attempts = self._finished(spark)
        pending_runs = [
            run for run in validated_runs if run.name not in finished_attempts
        ][:max_runs]
        runs_by_preparation = defaultdict(list)
        for run in pending_runs:
            runs_by_preparation[run.spec.preparation_key].append(run)
            run.spec.check_outputs(spark)
        for run_group in runs_by_preparation.values():
            with scratch_scope(spark), prepare_sides(spark, run_group[0].spec) as data:
                map_concurrently(
                    spark, partial(_complete_run, spark, data), run_group, parallelism
                )
        return [run.name for run in pending_runs]

    def reports(self, spark: SparkSession) -> DataFrame:
        """Read the reports of all finished runs into a DataFrame with `run`, `name` and `value` columns."""
        empty_df = create_literal_table(spark, [], f"run string, {REPORT_SCHEMA}")
        report_dfs = [
            read_report(spark, files.join(attempt_path, _REPORT)).withColumn(
                "run", F.lit(name)
            )
            for name, attempt_path in self._finished(spark).items()
        ]
        return union_by_name([empty_df, *report_dfs])

    def summary(self, spark: SparkSession, metrics: list[str]) -> DataFrame:
        """Pivot the reports to one row per finished `run`, with a column for each of `metrics`."""
        metric_columns = (
            F.max(F.when(F.col("name") == metric, F.col("value"))).alias(metric)
            for metric in metrics
        )
        return self.reports(spark).groupBy("run").agg(*metric_columns)

    def _check(self, name: str, variables: Mapping[str, Any]) -> _Run:
        attempt_path = files.new_attempt_path(files.join(self.folder, name))
        return _Run(
            name,
            load_spec(
                self.spec, {**variables, "output": attempt_path}, self.components
            ),
            attempt_path,
        )

    def _finished(self, spark: SparkSession) -> dict[str, str]:
        attempt_paths = {
            name: files.find_finished_attempt(spark, files.join(self.folder, name))
            for name in self.runs
        }
        return {name: path for name, path in attempt_paths.items() if path}


def _complete_run(spark: SparkSession, sides: TrainTestData, run: _Run) -> None:
    outcome = train_and_report(run.spec, sides)
    report_path = files.join(run.attempt, _REPORT)
    if not files.exists(spark, report_path):
        report_writer(report_path).write(outcome.report)
    files.mark_finished(spark, run.attempt)
