"""Text tokenization and term counting."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted
from modelyard.operators.columns import ColumnSelector
from modelyard.params import Learner, Setting, Stage, positive_integer, text
from modelyard.runtime.frames import require_columns

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


class WordTokenizer(Stage):
    """Lowercases text and tokenizes it into runs of Unicode letters and digits. Null text yields an empty array."""

    inputCol = Setting("the text", text)
    outputCol = Setting("where its words go, in order and with repeats", text, "tokens")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        (input_col,) = require_columns(dataset, [settings.inputCol])
        tokenizer = RegexTokenizer(
            inputCol="_text",
            outputCol=settings.outputCol,
            pattern=WORD_PATTERN,
            gaps=False,
        )
        return tokenizer.transform(
            dataset.withColumn("_text", F.coalesce(quoted(input_col), F.lit("")))
        ).drop("_text")


class TermCounter(Learner):
    """Builds count vectors of bounded size: the most frequent terms get dedicated indices and the rest are hashed."""

    inputCol = Setting("the list of terms", text, "tokens")
    outputCol = Setting("their counts", text, "features")
    ownSlots = Setting(
        "how many of the commonest training terms get a slot each",
        positive_integer,
        2**18,
    )
    sharedSlots = Setting(
        "how many slots all other terms are hashed to", positive_integer, 2**12
    )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        settings = self.settings
        cv_model = CountVectorizer(
            inputCol=settings.inputCol, outputCol="_own", vocabSize=settings.ownSlots
        ).fit(dataset)
        vocab_remover = StopWordsRemover(
            inputCol=settings.inputCol, outputCol="_others", caseSensitive=True
        )
        # Pass the vocabulary within the JVM, since Python would fetch and send it one word at a time.
        vocab_remover._java_obj.setStopWords(cv_model._java_obj.vocabulary())
        hashing_tf = HashingTF(
            inputCol="_others", outputCol="_shared", numFeatures=settings.sharedSlots
        )
        assembler = VectorAssembler(
            inputCols=["_own", "_shared"], outputCol=settings.outputCol
        )
        return PipelineModel(
            [
                cv_model,
                vocab_remover,
                hashing_tf,
                assembler,
                ColumnSelector(columns=["* EXCEPT (_own, _others, _shared)"]),
            ]
        )
