"""Example user-defined plugins for each component type. The bundled specs reference them by import path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import (
    AggregateEvaluator,
    Learner,
    Reader,
    Setting,
    Splitter,
    Stage,
    Writer,
)
from modelyard.functions.expressions import quoted
from modelyard.functions.text import parse_long_date
from modelyard.operators.terms import TermCounts, join_vocabulary
from modelyard.params import Settings, number, text, to_string_list
from modelyard.sources.sparse_text import format_sparse_line
from modelyard.sources.tables import SparkWriter


class AbstractReader(Reader):
    """Reads word triples and a vocabulary into one row per abstract: `words`, `word_counts` and their `total`.

    Words are sorted by ID. Out-of-vocabulary IDs are dropped, so array lengths are bounded by the vocabulary size.
    """

    triples = Setting("Parquet table of abstract_id, word_id and occurrences", text)
    vocabulary = Setting("Parquet table of word_id and word", text)

    def read(self, spark: SparkSession) -> DataFrame:
        term_counts = TermCounts(
            spark.read.parquet(self.settings.triples),
            "abstract_id",
            "word_id",
            "occurrences",
        )
        counts_df, _ = join_vocabulary(
            term_counts, spark.read.parquet(self.settings.vocabulary)
        )
        abstracts_df = counts_df.groupBy("abstract_id").agg(
            F.expr(
                "sort_array(collect_list(struct(word_id, word, occurrences))) AS entries"
            ),
            F.expr("sum(occurrences) AS total"),
        )
        array_exprs = ["entries.word AS words", "entries.occurrences AS word_counts"]
        return abstracts_df.selectExpr("abstract_id", *array_exprs, "total")


class SparseTextWriter(Writer):
    """Writes each row's label and non-zero features as a line of `index:value` text."""

    location = Setting("the folder to create", text)
    labelCol = Setting("the label", text, "label")
    featuresCol = Setting("the vector", text, "features")

    def _files(self) -> SparkWriter:
        return SparkWriter(format="text", location=self.settings.location)

    def check_target(self, spark: SparkSession) -> None:
        self._files().check_target(spark)

    def write(self, rows: DataFrame) -> None:
        self._files().write(
            rows.select(
                format_sparse_line(self.settings.labelCol, self.settings.featuresCol)
            )
        )


class LongDateParser(Stage):
    """Parses dates formatted like `March 5, 2019`. Returns null for any other input."""

    inputCol = Setting("the text", text)
    outputCol = Setting("the date", text)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.settings.outputCol, parse_long_date(F.col(self.settings.inputCol))
        )


class DateSplitter(Splitter):
    """Splits rows chronologically into train and test sets. No date spans both, and rows with null dates are dropped."""

    dateCol = Setting("the date", text)
    share = Setting(
        "training ends with the first day by which this share of the dated rows is reached",
        number,
        0.8,
    )

    def _check(self, settings: Settings) -> None:
        if not 0 < settings.share <= 1:
            raise ValueError("share must be above 0 and at most 1")

    def split(self, rows: DataFrame) -> list[DataFrame]:
        date_col = F.col(self.settings.dateCol)
        # The exact percentile keeps one counter per distinct day, merged across tasks, so the date range bounds memory use.
        days_df = rows.select(F.unix_date(date_col).alias("day"))
        (cutoff_day,) = days_df.selectExpr(
            f"percentile_disc({self.settings.share}D) WITHIN GROUP (ORDER BY day)"
        ).first()
        cutoff_date = F.date_from_unix_date(F.lit(cutoff_day).cast("int"))
        return [
            rows.filter(date_col <= cutoff_date),
            rows.filter(date_col > cutoff_date),
        ]


class SignalShape(Stage):
    """Adds `line_length` (sum of absolute differences between consecutive samples) and `peak_to_peak` (max - min)."""

    inputCols = Setting("the integer samples in time order", to_string_list)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        samples_sql = ", ".join(map(quoted, self.settings.inputCols))
        abs_diffs_sql = "transform(_signal, (sample, at) -> abs(sample - _signal[greatest(at - 1, 0)]))"
        return dataset.selectExpr(
            "*", f"CAST(array({samples_sql}) AS array<bigint>) AS _signal"
        ).selectExpr(
            "* EXCEPT (_signal)",
            f"aggregate({abs_diffs_sql}, 0L, (total, step) -> total + step) AS line_length",
            "array_max(_signal) - array_min(_signal) AS peak_to_peak",
        )


class RelativeToMean(Learner):
    """Divides a column by its training mean. The result is null if that mean is 0 or undefined."""

    inputCol = Setting("the numeric column", text)
    outputCol = Setting("the ratio", text)

    def _fit(self, dataset: DataFrame) -> Divider:
        (mean,) = dataset.agg(F.avg(self.settings.inputCol)).first()
        return Divider(**vars(self.settings), divisor=mean or 0.0)


class Divider(Stage):
    """Divides a column by a constant."""

    inputCol = Setting("the numeric column", text)
    outputCol = Setting("the ratio", text)
    divisor = Setting("what to divide by; 0 gives null", number)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        return dataset.withColumn(
            settings.outputCol, F.try_divide(settings.inputCol, F.lit(settings.divisor))
        )


class _ProbabilityEvaluator(AggregateEvaluator):
    labelCol = Setting("the truth, 0 or 1", text, "label")
    scoreCol = Setting("the predicted probability of label 1", text, "score")

    def isLargerBetter(self) -> bool:
        return False


class LogLoss(_ProbabilityEvaluator):
    """Computes the mean negative log of the predicted probability of the true label."""

    floor = Setting(
        "the least probability counted, which keeps a confident miss finite",
        number,
        1e-15,
    )

    def expression(self) -> Column:
        settings = self.settings
        score = F.col(settings.scoreCol)
        true_label_prob = F.when(F.col(settings.labelCol) == 1, score).otherwise(
            1 - score
        )
        return F.avg(-F.log(F.greatest(true_label_prob, F.lit(settings.floor))))


class BrierScore(_ProbabilityEvaluator):
    """Computes the mean squared difference between the predicted probability and the label."""

    def expression(self) -> Column:
        return F.avg(
            (F.col(self.settings.scoreCol) - F.col(self.settings.labelCol)) ** 2
        )


class ExampleCount(AggregateEvaluator):
    """Counts the evaluated rows."""

    def expression(self) -> Column:
        return F.count("*")


class ShareWhere(AggregateEvaluator):
    """Computes the fraction of rows that satisfy a SQL condition."""

    condition = Setting("an SQL condition", text)

    def expression(self) -> Column:
        return F.avg(F.when(F.expr(self.settings.condition), 1).otherwise(0))
