import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from modelyard.operators.columns import ColumnRenamer, RowFilter, WideTableAssembler
from modelyard.runtime.frames import create_literal_table
from tests.support import assert_rows_equal


def test_rename_preserves_position_type_and_metadata(spark):
    df = (
        spark.range(1)
        .selectExpr("int(id) AS y", "id")
        .withMetadata("y", {"unit": "class"})
    )
    renamed_df = ColumnRenamer(existingName="y", newName="label").copy().transform(df)
    assert renamed_df.dtypes == [("label", "int"), ("id", "bigint")]
    assert renamed_df.schema["label"].metadata == {"unit": "class"}


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [("z", "label", "missing"), ("y", "ID", "already exist")],
)
def test_rename_rejects_missing_source_or_existing_target_column(
    spark, old, new, complaint
):
    with pytest.raises(ValueError, match=complaint):
        ColumnRenamer(existingName=old, newName=new).transform(
            spark.range(1).selectExpr("id", "1 AS y")
        )


def test_wide_table_columns_are_assembled_in_numeric_order(spark):
    df = spark.range(1).selectExpr(
        "id", "7 AS y", *sorted(f"{i} AS X{i}" for i in range(1, 179))
    )
    row = WideTableAssembler().transform(df).first()
    assert (row.id, row.label, row.X10, list(row.features)) == (
        0,
        7,
        10,
        list(range(1, 179)),
    )
    with pytest.raises(ValueError, match="X5"):
        WideTableAssembler().transform(df.drop("X5"))


def test_assembler_raises_on_null_unless_in_skip_mode(spark):
    df = create_literal_table(spark, [(1, 1), (2, None)], "y int, X1 int")
    assert_rows_equal(
        WideTableAssembler(count=1, handleInvalid="skip").transform(df).select("label"),
        [(1,)],
    )
    with pytest.raises(Py4JJavaError, match="Encountered null"):
        WideTableAssembler(count=1).transform(df).collect()


def test_vector_assembler_rejects_string_columns(spark):
    with pytest.raises(IllegalArgumentException, match="not supported"):
        VectorAssembler(inputCols=["name"], outputCol="features").transform(
            spark.sql("SELECT 'a' AS name")
        )


def test_row_filter_drops_null_and_non_finite_values(spark):
    rows = [
        (1, 1.0),
        (9, 1.0),
        (None, 1.0),
        (1, None),
        (1, float("nan")),
        (1, float("-inf")),
    ]
    stage = RowFilter(finiteCols=["a.b", "c d"], condition="`a.b` < 5")
    assert_rows_equal(
        stage.transform(create_literal_table(spark, rows, "`a.b` int, `c d` double")),
        [(1, 1.0)],
    )


def test_stages_can_be_saved_and_loaded(spark, tmp_path):
    stages = [
        RowFilter(condition="id > 1"),
        ColumnRenamer(existingName="id", newName="n"),
    ]
    PipelineModel(stages).save(f"{tmp_path}/model")
    assert (
        PipelineModel.load(f"{tmp_path}/model").transform(spark.range(3)).first().n == 2
    )
