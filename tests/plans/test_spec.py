import json

import pytest
from pyspark.ml.feature import OneHotEncoder

from modelyard import SourceError, SpecError, load_spec, package_aliases, run_experiment
from modelyard.operators.columns import WideTableAssembler
from modelyard.plans.components import resolve_class
from modelyard.sources.tables import SparkReader
from tests.plans.specs import (
    NumberReader,
    component,
    make_csv_writer_spec,
    make_tree_spec,
)
from tests.support import jobs_started

TREE = "org.apache.spark.ml.classification.DecisionTreeClassifier"
SQL = "org.apache.spark.ml.feature.SQLTransformer"

INVALID_SPECS = {
    "spec: missing execution": {**make_tree_spec(), "execution": None},
    "spec: unknown key 'metric'": {**make_tree_spec(), "metric": {}},
    "spark: expected an object": {**make_tree_spec(), "spark": {"a": {"b": 1}}},
    "execution.storage: unknown level 'RAM'": {
        **make_tree_spec(),
        "execution": {"storage": "RAM", "lazily": True},
    },
    "execution.lazily: expected bool": {
        **make_tree_spec(),
        "execution": {"storage": "NONE", "lazily": "yes"},
    },
    "level: unknown level 'job'": {
        **make_tree_spec(),
        "metrics": {"spark": {"level": "job", "writer": make_csv_writer_spec("x")}},
    },
    "metrics.applicative: missing writer": {
        **make_tree_spec(),
        "metrics": {"applicative": {}},
    },
    "workflow: missing postprocessors": make_tree_spec(postprocessors=None),
    "workflow.estimators: expected list": make_tree_spec(estimators={}),
    "unknown class 'Tree'": make_tree_spec(estimators=[component("Tree")]),
    "unknown class 'json.SparkReader'": make_tree_spec(
        reader=component("json.SparkReader")
    ),
    "unknown class 'no.such.RandomSplitter'": make_tree_spec(
        splitter=component("no.such.RandomSplitter", weights=[1, 1])
    ),
    "'statement' is not valid SQL": make_tree_spec(
        postprocessors=[component(SQL, statement="SELEC * FROM __THIS__")]
    ),
    "'columns' is not valid SQL": make_tree_spec(
        postprocessors=[component("ColumnSelector", columns=["id", "x +"])]
    ),
    "needs a value for statement": make_tree_spec(postprocessors=[component(SQL)]),
    "needs a value for inputCol": make_tree_spec(
        postprocessors=[component("pyspark.ml.feature.IndexToString")]
    ),
    "two writers": make_tree_spec(writer=make_csv_writer_spec("/x/y"))
    | {"metrics": {"applicative": {"writer": make_csv_writer_spec("/x/")}}},
    "subprocess.Popen is no reader": make_tree_spec(
        reader=component("subprocess.Popen", args="true")
    ),
    "parameter 'maxDepth': Could not convert": make_tree_spec(
        estimators=[component(TREE, maxDepth="deep")]
    ),
    "has no parameter 'words'": make_tree_spec(
        reader=component("modelyard.jobs.plugins.AbstractReader", words="x")
    ),
    "has no parameter 'depth'": make_tree_spec(estimators=[component(TREE, depth=1)]),
    "maxDepth given invalid value -1": make_tree_spec(
        estimators=[component(TREE, maxDepth=-1)]
    ),
    "parameter 'maxDepth' is null": make_tree_spec(
        estimators=[component(TREE, maxDepth=None)]
    ),
    "has no parameter 'old'": make_tree_spec(
        postprocessors=[component("ColumnRenamer", old="a")]
    ),
    "needs a value for existingName, newName": make_tree_spec(
        postprocessors=[component("ColumnRenamer")]
    ),
    "weights must be": make_tree_spec(
        splitter=component("RandomSplitter", weights=[-1, 2])
    ),
    "'fitTime' is the name of a built-in": make_tree_spec(
        evaluators={"fitTime": component("RegressionQuality")}
    ),
    "no value was given for": make_tree_spec(estimators=["${model}"]),
    "neither JSON nor the path": "{not json",
}


@pytest.mark.parametrize("complaint", INVALID_SPECS)
def test_rejects_invalid_spec_before_any_job(spark, complaint):
    with jobs_started(spark) as job_ids, pytest.raises(SpecError, match=complaint):
        run_experiment(spark, INVALID_SPECS[complaint])
    assert not job_ids


def test_loads_spec_from_mapping_json_or_file(tmp_path):
    path = tmp_path / "spec.json"
    path.write_text(json.dumps(make_tree_spec()))
    assert (
        len(
            {
                load_spec(source).preparation_key
                for source in (make_tree_spec(), path.read_text(), path, str(path))
            }
        )
        == 1
    )


def test_substitutes_placeholders_within_strings_and_as_whole_values(tmp_path):
    reader = component("SparkReader", format="csv", location="${folder}/a.csv")
    template = make_tree_spec(
        reader=reader, estimators=[component(TREE, maxDepth="${n}")]
    )
    spec = load_spec(template, {"folder": tmp_path, "n": 3})
    assert (spec.reader.settings.location, spec.estimators[0].getMaxDepth()) == (
        f"{tmp_path}/a.csv",
        3,
    )


def test_coerces_numeric_params_and_defaults_to_fixed_seed():
    trees = [component(TREE, maxDepth=3.0, minInfoGain=1), component(TREE, seed=2**40)]
    first, second = load_spec(make_tree_spec(estimators=trees)).estimators
    assert (
        first.getMaxDepth(),
        first.getMinInfoGain(),
        first.getSeed(),
        second.getSeed(),
    ) == (3, 1.0, 42, 2**40)


def test_sets_param_not_exposed_by_pyspark_constructor():
    (tree,) = load_spec(
        make_tree_spec(estimators=[component(TREE, thresholds=[1, 0.5])])
    ).estimators
    assert tree.getThresholds() == [1.0, 0.5]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("org.example.reader.SparkReader", SparkReader),
        ("org.example.EpilepticSeizureRecognitionTransformer", WideTableAssembler),
        ("org.apache.spark.ml.feature.OneHotEncoderEstimator", OneHotEncoder),
        ("numbers", NumberReader),
    ],
)
def test_resolves_class_names(name, expected):
    custom_components = {
        "numbers": NumberReader,
        **package_aliases("org.example", "org.example.reader"),
    }
    assert resolve_class(name, custom_components) is expected


def test_rejects_unknown_output_format_before_any_job(spark, tmp_path):
    spec = make_tree_spec(
        writer=component("SparkWriter", format="cvs", location=f"{tmp_path}/out")
    )
    with jobs_started(spark) as job_ids, pytest.raises(
        SourceError, match="unknown format 'cvs'"
    ):
        run_experiment(spark, spec)
    assert not job_ids
