import pytest

from modelyard import Series, SpecError
from tests.plans.specs import NumberReader, component, make_tree_spec
from tests.support import read_directory_contents

SPEC = make_tree_spec(
    reader=component("numbers"),
    splitter=component("KeyedSplitter", weights=[8, 2], keys=["id"], seed="${seed}"),
    estimators=[
        component(
            "pyspark.ml.classification.DecisionTreeClassifier", maxDepth="${depth}"
        )
    ],
)


def series(output_dir, runs, reader_cls=NumberReader):
    variables = {
        name: {"depth": depth, "seed": seed} for name, (depth, seed) in runs.items()
    }
    return Series(SPEC, variables, str(output_dir), {"numbers": reader_cls})


def test_restart_keeps_completed_reports_and_retries_partial_writes(spark, tmp_path):
    sweep = series(tmp_path, {"a": (0, 1), "b": (1, 1), "c": (2, 1)})
    assert sweep.reports(spark).isEmpty()
    assert sweep.run(spark, max_runs=1) == ["a"]
    # Simulate the partial output left by a crash during a write.
    partial_report_dir = tmp_path / "b" / "attempt-0" / "report"
    partial_report_dir.mkdir(parents=True)
    (partial_report_dir / "part-0.csv").write_text("name,value\nright,-1")
    files_before = read_directory_contents(tmp_path)

    assert sweep.run(spark, parallelism=2) == ["b", "c"]
    assert sweep.run(spark) == []
    assert files_before.items() <= read_directory_contents(tmp_path).items()
    accuracy = dict(sweep.summary(spark, ["right"]).collect())
    assert accuracy["a"] < 0.9 < min(accuracy["b"], accuracy["c"])
    assert sweep.reports(spark).filter("name = 'right'").count() == 3


def test_invalid_spec_fails_series_before_first_run(spark, tmp_path):
    with pytest.raises(SpecError):
        series(tmp_path, {"good": (1, 1), "bad": (-1, 1)}).run(spark, max_runs=1)
    assert not list(tmp_path.iterdir())


def test_runs_with_same_preparation_reuse_prepared_data(spark, tmp_path):
    read_calls = []

    class CountingReader(NumberReader):
        def read(self, spark):
            read_calls.append(self)
            return super().read(spark)

    series(tmp_path, {"a": (1, 1), "b": (1, 2), "c": (2, 1)}, CountingReader).run(spark)
    assert len(read_calls) == 2
