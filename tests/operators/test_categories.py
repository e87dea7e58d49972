import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import RFormula, StringIndexer, VectorAssembler

from modelyard.operators.categories import (
    FrequencyIndexer,
    IndexDecoder,
    IndicatorEncoder,
    merge_indexers,
)
from modelyard.operators.formula import FormulaEncoder
from modelyard.runtime.frames import create_literal_table
from modelyard.runtime.scratch import store
from tests.support import assert_rows_equal, collect_tuples


def names(spark, *values):
    return create_literal_table(spark, zip(values), "name string")


def make_indexer(**params):
    return FrequencyIndexer(inputCols=["name"], outputCols=["number"], **params)


@pytest.mark.parametrize("invalid", ["keep", "skip"])
def test_indices_match_mllib_string_indexer(spark, many_partitions, invalid):
    train_df = names(spark, "b", "a", "c", "c", None, "A", " a")
    test_df = names(spark, "a", "b", "c", "A", " a", "new", None)
    expected_df = (
        StringIndexer(inputCol="name", outputCol="number", handleInvalid=invalid)
        .fit(train_df)
        .transform(test_df)
    )
    assert_rows_equal(
        make_indexer(handleInvalid=invalid).fit(train_df).transform(test_df),
        collect_tuples(expected_df),
    )


def test_unseen_value_raises_in_error_mode(spark):
    with pytest.raises(SparkRuntimeException, match="unseen value in column name"):
        make_indexer(handleInvalid="error").fit(names(spark, "a")).transform(
            names(spark, "b")
        ).collect()


def test_ties_break_by_full_string_code_point_order_and_indices_round_trip(
    spark, tiny_broadcasts
):
    values = ["", "x" * 500 + "a", "x" * 500 + "b", "\uffff", "🙂"]
    df = names(spark, *reversed(values), None)
    decoder = IndexDecoder(
        inputCol="number", outputCol="decoded", numberedLike="number"
    )
    decoded_df = Pipeline(stages=[make_indexer(), decoder]).fit(df).transform(df)
    assert_rows_equal(
        decoded_df,
        [(value, float(index), value) for index, value in enumerate([*values, None])],
    )


def test_unselected_text_column_is_not_shuffled(spark, tiny_broadcasts):
    df = store(
        spark.range(200).selectExpr("id", "repeat(string(id), 50) AS essay"), "essays"
    )
    indexed_df = (
        FrequencyIndexer(inputCols=["id", "essay"], outputCols=["a", "b"])
        .fit(df)
        .transform(df)
    )
    plan = indexed_df.select("a", "b")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") == 2
    assert all(
        "sha2" in line or "Relation" in line
        for line in plan.splitlines()
        if "essay#" in line
    )


def test_all_null_column_has_no_categories(spark):
    stages = [make_indexer(), IndicatorEncoder(inputCols=["number"])]
    row = (
        Pipeline(stages=stages)
        .fit(names(spark, None))
        .transform(names(spark, "a"))
        .first()
    )
    assert (row.number, row.features.size) == (0, 0)


@pytest.mark.parametrize(
    ("nominal", "as_categories"), [([], False), (["number"], True)]
)
def test_trees_use_categorical_splits_only_for_nominal_columns(
    spark, nominal, as_categories
):
    df = names(spark, *"aaabbc").selectExpr("name", "int(name = 'b') AS label")
    stages = [
        make_indexer(nominalCols=nominal),
        VectorAssembler(inputCols=["number"], outputCol="features"),
    ]
    tree = Pipeline(stages=[*stages, DecisionTreeClassifier()]).fit(df).stages[-1]
    assert (" in {" in tree.toDebugString) == as_categories


@pytest.mark.parametrize("formula", ["y ~ x + kind + kind:x", "y ~ kind:size + x:y"])
def test_formula_features_match_mllib(spark, formula):
    df = spark.range(30).selectExpr(
        "id / 2 AS y",
        "id % 4 AS x",
        "string(int(sqrt(id))) AS kind",
        "string(id < 9) AS size",
    )
    actual_df, expected_df = (
        encoder_cls(formula=formula).fit(df).transform(df)
        for encoder_cls in (FormulaEncoder, RFormula)
    )
    assert dict(actual_df.select("label", "features").collect()) == dict(
        expected_df.select("label", "features").collect()
    )


@pytest.mark.parametrize("formula", ["y", "y ~", "y ~ a +", "y ~ a * b", "y ~ ."])
def test_unsupported_formulas_are_rejected(formula):
    with pytest.raises(ValueError, match="not of the form"):
        FormulaEncoder(formula=formula)


def test_single_column_indexers_are_merged_unless_dependent(spark):
    df = spark.range(20).selectExpr("id % 3 AS a", "id % 7 AS b")
    stages = [
        FrequencyIndexer(inputCol=column, outputCol=f"{column}_number")
        for column in ("a", "b", "a_number")
    ]
    merged_stages = merge_indexers(stages)
    assert [stage.settings.inputCols for stage in merged_stages] == [
        ["a", "b"],
        ["a_number"],
    ]
    expected_df, actual_df = (
        Pipeline(stages=indexers).fit(df).transform(df)
        for indexers in (stages, merged_stages)
    )
    assert_rows_equal(actual_df, collect_tuples(expected_df))


def test_original_values_are_stored_only_when_decodable(spark):
    df = spark.range(9).selectExpr("id", "repeat(string(id % 4), 500) AS review")
    model = FrequencyIndexer(inputCol="review", outputCol="label", decodable=False).fit(
        df
    )
    indexed_df = model.transform(df)
    assert_rows_equal(
        indexed_df.select("id", "label"),
        [(row_id, float(row_id % 4)) for row_id in range(9)],
    )
    assert "value" not in model.categories[0].numbering.rows(spark).columns
    with pytest.raises(ValueError, match="decodable turned off"):
        IndexDecoder(inputCol="label", outputCol="text").transform(indexed_df)
