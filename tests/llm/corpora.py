"""Small test corpora. All text is synthetic, including any credentials and offensive language."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.runtime.frames import create_literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size text_hash id_hash uses score spans n_words kept line first word group dropped pool node listed _key0 a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(
    seed: object, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate text of `num_words` random words, each with two to four syllables."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_word_edits(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with up to `num_edits` random word substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "One"),
    (9004, "oNE\n"),
    (
        9005,
        "ÉCOLE école İstanbul \u212a \u017f a\u00a0b\u2003c\x85d\x1ce nul\x00byte e\u0301 \U0001f600 漢字",
    ),
    (9006, "x" * 200_000),
    (9007, prose("long", 30_000)),
    (9008, "again " * 3000),
    (9009, "12 34 !? <|endoftext|>\r\n\r\n"),
    (None, prose("unnamed", 40)),
    (None, None),
    (9010, prose("twice", 40)),
    (9010, prose("twice", 40)),
    (9010, prose("same id", 40)),
    (-(2**63), prose("least id", 25)),
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with extra columns to test for name collisions."""
    df = create_literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
