import json
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F

from modelyard import (
    ExperimentError,
    OutputExistsError,
    Stage,
    load_spec,
    prepare_sides,
    run_experiment,
)
from modelyard.__main__ import main
from modelyard.operators.execution_metrics import build_stage_table
from modelyard.plans.components import package_aliases
from modelyard.plans.recorder import record_events
from modelyard.runtime.caching import STORAGE_LEVELS
from modelyard.runtime.session import job_property
from modelyard.sources.event_log import PHASE_PROPERTY
from tests.plans.specs import component, make_csv_writer_spec, make_tree_spec
from tests.support import read_directory_contents, jobs_started, read_single_csv


def get_deterministic_metrics(result):
    return {
        name: value
        for name, value in result.metrics.items()
        if not name.endswith("Time")
    }


def test_spec_with_jvm_class_names_reads_csv_and_writes_both_reports(spark, tmp_path):
    (tmp_path / "rows.tsv").write_text(
        "\tkind\ty\n" + "".join(f"{n}\t{'abc'[n % 3]}\t{n % 3}\n" for n in range(90))
    )
    mllib = "org.apache.spark.ml"
    options = {"sep": "\t", "inferSchema": True, "header": True}
    spec = make_tree_spec(
        reader=component(
            "org.example.SparkReader",
            format="csv",
            location=f"{tmp_path}/rows.tsv",
            options=options,
        ),
        transformers=[
            component(
                f"{mllib}.feature.StringIndexer",
                inputCol="kind",
                outputCol="number",
                handleInvalid="keep",
            ),
            component(
                f"{mllib}.feature.VectorAssembler",
                inputCols=["_c0", "number"],
                outputCol="features",
            ),
            component("org.example.ColumnRenamer", existingName="y", newName="label"),
        ],
        splitter=component("org.example.RandomSplitter", weights=[0.6, 0.4]),
        evaluators={
            "f1": component(
                f"{mllib}.evaluation.MulticlassClassificationEvaluator", metricName="f1"
            )
        },
    )
    spec["spark"] = {"spark.master": "local"}
    spec["metrics"] = {
        "applicative": {"writer": make_csv_writer_spec(tmp_path / "report")},
        "spark": {"level": "task", "writer": make_csv_writer_spec(tmp_path / "tasks")},
    }
    aliases = package_aliases("org.example")
    result = run_experiment(spark, json.dumps(spec), components=aliases)

    report = dict(read_single_csv(tmp_path / "report").values)
    assert report == result.metrics
    assert (
        report["f1"],
        report["trainCount"] + report["testCount"],
        report["resultsFirstRowSize"],
    ) == (1, 90, 8)
    assert report["fitTime"] > 0 and report["transformTime"] > 0
    assert set(read_single_csv(tmp_path / "tasks").end_reason) == {"Success"}

    files_before = read_directory_contents(tmp_path)
    with jobs_started(spark) as job_ids, pytest.raises(OutputExistsError):
        run_experiment(spark, spec, components=aliases)
    assert not job_ids and read_directory_contents(tmp_path) == files_before


@pytest.mark.parametrize(
    ("slot", "fitted_on"),
    [
        ("transformers", "source"),
        ("preprocessors", "train"),
        ("estimators", "train"),
        ("postprocessors", "test"),
    ],
)
def test_each_stage_list_is_fitted_on_expected_dataset(spark, slot, fitted_on):
    stage = component(
        "modelyard.jobs.plugins.RelativeToMean", inputCol="x", outputCol="ratio"
    )
    evaluators = {
        "gap": component(
            "RegressionQuality", metricName="mae", labelCol="x", predictionCol="ratio"
        )
    }
    result = run_experiment(
        spark,
        make_tree_spec(**{"estimators": [], "evaluators": evaluators, slot: [stage]}),
    )
    (fitted_mean,) = getattr(result.sides, fitted_on).agg(F.avg("x")).first()
    (test_mean,) = result.sides.test.agg(F.avg("x")).first()
    assert result.metrics["gap"] == pytest.approx(
        test_mean * (1 - 1 / fitted_mean), rel=1e-12
    )


def test_only_frequency_indexer_lets_tree_use_high_cardinality_column(spark):
    def run_with_indexer(class_name):
        assembler = component(
            "pyspark.ml.feature.VectorAssembler",
            inputCols=["x", "number"],
            outputCol="features",
        )
        indexer = component(class_name, inputCols=["id"], outputCols=["number"])
        return run_experiment(spark, make_tree_spec(transformers=[indexer, assembler]))

    assert run_with_indexer("FrequencyIndexer").metrics["right"] > 0.9
    with pytest.raises(IllegalArgumentException, match="maxBins"):
        run_with_indexer("org.apache.spark.ml.feature.StringIndexer")


def test_lazy_and_eager_runs_produce_same_metrics(spark):
    spec = load_spec(make_tree_spec())
    assert get_deterministic_metrics(
        run_experiment(spark, spec)
    ) == get_deterministic_metrics(run_experiment(spark, replace(spec, lazily=True)))


@pytest.mark.parametrize("lazily", [False, True])
def test_splits_are_fully_cached_unless_spec_is_lazy(spark, lazily):
    def count_cached_partitions():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(rdd.numCachedPartitions() for rdd in storage_info if rdd.diskSize())

    spec = replace(
        load_spec(make_tree_spec()), lazily=lazily, storage=STORAGE_LEVELS["DISK_ONLY"]
    )
    with prepare_sides(spark, spec) as splits:
        assert (
            splits.train.storageLevel
            == splits.test.storageLevel
            == STORAGE_LEVELS["NONE" if lazily else "DISK_ONLY"]
        )
        assert lazily or count_cached_partitions() == 4


def test_uses_all_rows_for_train_and_test_without_splitter(spark):
    result = run_experiment(spark, make_tree_spec(splitter=None))
    assert (
        result.metrics["trainCount"]
        == result.metrics["testCount"]
        == result.results.count()
        == 100
    )


@pytest.mark.parametrize("lazily", [False, True])
@pytest.mark.parametrize(
    ("weights", "complaint"),
    [([1, 1, 1], "not 3 parts"), ([1, 0], "test side has no rows")],
)
def test_requires_two_splits_and_non_empty_test_set(spark, weights, complaint, lazily):
    spec = load_spec(
        make_tree_spec(
            splitter=component("KeyedSplitter", weights=weights, keys=["id"])
        )
    )
    with pytest.raises(ExperimentError, match=complaint):
        run_experiment(spark, replace(spec, lazily=lazily))


def test_spark_conf_applies_only_during_run(spark):
    observed_values = []

    class ConfSpyStage(Stage):
        def _transform(self, dataset):
            observed_values.append(
                dataset.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            return dataset

    spec = make_tree_spec(
        preprocessors=[component("witness")], postprocessors=[component("witness")]
    )
    run_experiment(
        spark,
        spec | {"spark": {"spark.sql.shuffle.partitions": 3}},
        components={"witness": ConfSpyStage},
    )
    assert observed_values == ["3", "3", "3"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_recording_includes_only_current_thread_and_selected_phases(spark):
    def run_job(phase, num_tasks):
        with job_property(spark, PHASE_PROPERTY, phase):
            spark.range(0, 50, numPartitions=num_tasks).collect()

    run_job("fit", 2)
    with record_events(spark) as recording:
        run_job("prepare", 3)
        run_job("fit", 4)
        other_thread = threading.Thread(target=run_job, args=("fit", 5))
        other_thread.start()
        other_thread.join()
        run_job("score", 6)
    stages = build_stage_table(recording.events(["fit", "score"])).collect()
    assert sorted((stage.task_attempts, stage.records_read) for stage in stages) == [
        (4, 50),
        (6, 50),
    ]


@pytest.mark.parametrize(
    "kind", ["SparkListenerTaskEnd", "SparkListenerStageCompleted"]
)
def test_rejects_recording_with_missing_events(spark, tmp_path, kind):
    with record_events(spark) as recording, job_property(spark, PHASE_PROPERTY, "fit"):
        spark.range(0, 50, numPartitions=3).collect()
    (log_file,) = Path(recording.folder).glob("[!.]*")
    lines = log_file.read_text().splitlines()
    lines.remove(next(line for line in lines if kind in line))
    (tmp_path / "log").write_text("\n".join(lines))
    with pytest.raises(ExperimentError, match="lacks events of stage"):
        replace(recording, folder=str(tmp_path)).events(["fit"])


def test_recording_fails_on_listener_queue_overflow(spark):
    registry = spark.sparkContext._jsc.sc().listenerBus().metrics().metricRegistry()
    with pytest.raises(ExperimentError, match="lacks 3 events"), record_events(spark):
        # Spark registers these two metrics itself, so they verify the queue and counter names.
        assert {"queue.shared.size", "queue.appStatus.numDroppedEvents"} <= set(
            registry.getNames()
        )
        registry.counter("queue.shared.numDroppedEvents").inc(3)


def test_fitting_preprocessor_does_not_recompute_upstream_transforms(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    @F.arrow_udf("double")
    def counting_udf(values):
        rows_processed.add(len(values))
        return values

    class CountingStage(Stage):
        def _transform(self, dataset):
            return dataset.withColumn("x", counting_udf("x"))

    scaler = component("Standardizer", inputCol="x", outputCol="z")
    spec = make_tree_spec(
        transformers=[component("costly")],
        preprocessors=[scaler],
        estimators=[],
        evaluators={},
    )
    run_experiment(spark, spec, components={"costly": CountingStage})
    assert rows_processed.value == 100


def test_cli_prints_metrics_or_concise_error(capsys):
    spec = json.dumps(
        make_tree_spec(
            splitter=component("KeyedSplitter", weights="${weights}", keys=["${key}"])
        )
    )
    main(["--config", spec, "--set", "weights=[1, 1]", "--set", "key=id"])
    assert json.loads(capsys.readouterr().out)["right"] > 0.9
    with pytest.raises(SystemExit):
        main(["--config", spec])
    assert "no value was given for ${weights}" in capsys.readouterr().err
