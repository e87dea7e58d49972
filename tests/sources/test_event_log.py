import pyarrow as pa

from modelyard.runtime.frames import create_literal_table
from modelyard.runtime.session import scoped_settings
from modelyard.sources.event_log import TASK_END, parse_events, read_event_logs
from tests.event_lines import job_start_event, task_end_event
from tests.support import assert_rows_equal, get_final_plan


def test_parse_events_skips_malformed_lines_and_deduplicates(spark):
    valid_line = task_end_event(stage=1, task=7, run_ms=5)
    # Deliberately truncated, concatenated or array-wrapped JSON.
    malformed_lines = [
        valid_line[:-1],
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        f"{valid_line}] [",
    ]
    rows = [
        ("app", *line)
        for line in enumerate(
            [valid_line, *malformed_lines, job_start_event([1]), f" {valid_line} "]
        )
    ]
    log_df = create_literal_table(
        spark, rows * 2, "app_id string, line_no bigint, line string"
    )
    events_df = parse_events(log_df, [TASK_END], ["task_id", "bytes_written"])
    assert_rows_equal(
        events_df, [("app", 0, TASK_END, 7, None), ("app", 7, TASK_END, 7, None)]
    )


def test_each_line_is_parsed_once(spark, odd_dir):
    assert (
        get_final_plan(
            parse_events(spark.read.parquet(f"{odd_dir}/run_logs.parquet"))
        ).count("from_json")
        == 1
    )


def test_lines_are_numbered_across_splits_and_rolled_files(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 301)]
    (tmp_path / "app-1.inprogress").write_text("\n".join(lines))
    rolling_log_dir = tmp_path / "eventlog_v2_app-2"
    rolling_log_dir.mkdir()
    (rolling_log_dir / "appstatus_app-2").touch()
    for file_index, file_lines in ((2, lines[:100]), (10, lines[100:])):
        with pa.output_stream(
            rolling_log_dir / f"events_{file_index}_app-2.zstd", compression="zstd"
        ) as stream:
            stream.write("\n".join(file_lines).encode())
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        expected = [
            (app_id, line_no, line)
            for app_id in ("app-1", "app-2")
            for line_no, line in enumerate(lines, 1)
        ]
        assert_rows_equal(read_event_logs(spark, str(tmp_path)), expected)
