from pyspark.ml.linalg import Vectors

from modelyard.runtime.frames import create_literal_table
from modelyard.sources.quarantine import get_valid_records, get_rejected_records
from modelyard.sources.sparse_text import (
    SparseTextReader,
    format_sparse_line,
    parse_sparse_lines,
)
from tests.support import assert_rows_equal, get_final_plan, collect_tuples


def parse(spark, lines):
    return parse_sparse_lines(
        create_literal_table(spark, enumerate(lines), "id int, line string").coalesce(
            1
        ),
        width=9,
    )


def test_parses_valid_lines_into_labelled_vectors(spark):
    parsed_df = parse(
        spark, ["+1 1:0.5 9:-2", "", " # note", " -1  2:0  3:+1e1 ", "1", None]
    )
    assert collect_tuples(get_valid_records(parsed_df)) == [
        (0, 1.0, Vectors.sparse(9, {0: 0.5, 8: -2})),
        (3, 0.0, Vectors.sparse(9, {2: 10})),
        (4, 1.0, Vectors.sparse(9, {})),
    ]
    assert parsed_df.count() == 3


def test_reports_rejection_reason_for_each_invalid_line(spark):
    # Deliberately invalid lines, mapped to their rejection reasons.
    expected_reasons = {
        "0 1:1": "unknown label",
        "11 1:1": "unknown label",
        "1 1:": "malformed pair",
        "1 1:nan": "malformed pair",
        "1 0:1": "index out of range",
        "1 10:0": "index out of range",
        "1 2:1 2:0": "indexes do not rise",
        "1 1:-1e999": "value is not finite",
    }
    assert_rows_equal(
        get_rejected_records(parse(spark, expected_reasons), []).select(
            "raw", "reason"
        ),
        expected_reasons.items(),
    )


def test_each_line_is_parsed_once(spark):
    assert (
        get_final_plan(
            get_valid_records(parse(spark, ["1 1:1"])).filter("label = 1")
        ).count("ArrowEvalPython")
        == 1
    )


def test_vectors_round_trip_exactly_and_invalid_lines_are_quarantined(spark, tmp_path):
    vectors = [
        Vectors.dense(0.1 + 0.2, 0, -1e-300),
        Vectors.sparse(3, {1: 1e21}),
        Vectors.dense(0, 0, 0),
    ]
    df = spark.createDataFrame(
        [(1, vector) for vector in vectors], ["label", "features"]
    )
    df.select(format_sparse_line("label", "features")).coalesce(1).write.text(
        f"{tmp_path}/lines"
    )
    (tmp_path / "lines" / "extra.txt").write_text("? 1:1\n")

    reader = SparseTextReader(
        location=f"{tmp_path}/lines", numFeatures=3, quarantine=f"{tmp_path}/bad"
    )
    assert [row.features for row in reader.read(spark).collect()] == vectors
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"), [("extra.txt", "unknown label", "? 1:1")]
    )
