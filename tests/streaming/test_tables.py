import random

from pyspark.sql.types import StructType

from modelyard.runtime.frames import create_literal_table
from modelyard.streaming.tables import UpsertTable
from tests.support import assert_rows_equal, read_directory_contents

SCHEMA = "key int, version int, value string"


def test_upsert_keeps_highest_version_across_changes_and_snapshots(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], ["version"], max_changes=2
    )
    assert table.read(spark).isEmpty()
    rng, all_rows = random.Random(0), []
    versions = iter(rng.sample(range(100), 100))
    for batch_id in range(7):
        batch = [
            (
                rng.choice([None, 1, 2, 3, 4]),
                next(versions),
                rng.choice(["a", "b", None]),
            )
            for _ in range(4)
        ]
        assert table.upsert(create_literal_table(spark, batch, SCHEMA), batch_id)
        all_rows += batch
        assert_rows_equal(
            table.read(spark),
            {row[0]: row for row in sorted(all_rows, key=lambda row: row[1])}.values(),
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 3


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path):
    table = UpsertTable(str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], ["version"])
    batch_df = create_literal_table(spark, [(1, 1, "a")], SCHEMA)
    table.upsert(batch_df, 0)
    files_before = read_directory_contents(tmp_path)
    assert not table.upsert(batch_df, 0)
    assert read_directory_contents(tmp_path) == files_before
