import pytest

from modelyard import OutputExistsError, SourceError
from modelyard.sources.tables import SparkReader, SparkWriter
from tests.support import assert_rows_equal, read_directory_contents, collect_tuples


@pytest.fixture
def rows(spark):
    return spark.range(0, 60, numPartitions=6).selectExpr(
        "id", "nullif(id % 7, 0) AS rest"
    )


@pytest.mark.parametrize("name", ["parquet", "orc", "json", "csv"])
def test_rows_round_trip_in_each_format(spark, rows, tmp_path, name):
    io_params = {
        "format": name,
        "location": f"{tmp_path}/out",
        "options": {"header": True, "maxRecordsPerFile": 5},
    }
    SparkWriter(**io_params).write(rows)
    assert_rows_equal(
        SparkReader(**io_params, schema="id bigint, rest bigint").read(spark),
        collect_tuples(rows),
    )


@pytest.mark.parametrize(("limit", "parts"), [(None, 6), (2, 2), (10, 6)])
def test_coalesce_limits_part_file_count(rows, tmp_path, limit, parts):
    SparkWriter(format="csv", location=f"{tmp_path}/out", coalesce=limit).write(rows)
    assert len(list(tmp_path.glob("out/part-*"))) == parts


def test_existing_output_is_never_overwritten(spark, rows, tmp_path):
    target = {"format": "parquet", "location": f"{tmp_path}/out"}
    SparkWriter(**target).write(rows)
    files_before = read_directory_contents(tmp_path)
    with pytest.raises(OutputExistsError):
        SparkWriter(**target).check_target(spark)
    with pytest.raises(OutputExistsError):
        SparkWriter(**target).write(rows)
    with pytest.raises(TypeError, match="mode"):
        SparkWriter(**target, mode="overwrite")
    SparkWriter(**target, mode="ignore").write(rows)
    assert read_directory_contents(tmp_path) == files_before
    SparkWriter(**target, mode="append").write(rows)
    assert SparkReader(**target).read(spark).count() == 120


def test_invalid_source_config_raises_concise_errors(spark, tmp_path):
    with pytest.raises(SourceError, match="unknown format 'papyrus'"):
        SparkReader(format="papyrus", location=str(tmp_path)).read(spark)
    with pytest.raises(SourceError, match="nowhere does not exist"):
        SparkReader(format="parquet", location=f"{tmp_path}/nowhere").read(spark)
    with pytest.raises(ValueError, match="needs a location"):
        SparkReader(format="csv")


def test_path_option_is_checked_for_existing_output(spark, tmp_path):
    with pytest.raises(OutputExistsError):
        SparkWriter(format="csv", options={"path": str(tmp_path)}).check_target(spark)
