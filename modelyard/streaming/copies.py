"""Deduplicate a stream by sequence number, regardless of how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_PAGE_BITS = 12


def deduplicate_by_sequence(
    rows: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Keep the first row per combination of `keys` and integer `sequence_col`. Columns must round-trip through JSON.

    Stores one bitmap per 4,096 sequence numbers; `dropDuplicates` would retain state for each unique row indefinitely.
    """

    def deduplicate_page(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = state.get[0] if state.exists else bytes(2**_PAGE_BITS // 8)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for batch in batches:
            new_rows = batch[~seen[batch["bit"]]].drop_duplicates("bit")
            seen[new_rows["bit"]] = True
            yield new_rows[["row"]]
        state.update((np.packbits(seen).tobytes(),))

    # Serialize rows as JSON so that pandas does not lose precision on large integers in columns with nulls.
    paged_df = rows.select(
        *keys,
        F.shiftright(sequence_col, _PAGE_BITS).alias("page"),
        F.pmod(sequence_col, F.lit(2**_PAGE_BITS)).alias("bit"),
        F.to_json(F.struct("*")).alias("row"),
    )
    deduplicated_df = paged_df.groupBy(*keys, "page").applyInPandasWithState(
        deduplicate_page,
        "row string",
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(F.inline(F.array(F.from_json("row", rows.schema))))
