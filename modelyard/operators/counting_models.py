"""Count-based classifiers. The count tables stay distributed, so vocabulary size is unbounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.text import compact_key
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.params import Learner, Setting, Settings, number, positive_integer, text
from modelyard.runtime.frames import require_absent, require_columns


class TokenNaiveBayes(Learner):
    """Multinomial naive Bayes trained directly on token arrays. Out-of-vocabulary tokens are ignored.

    Equivalent to `CountVectorizer` followed by MLlib's `NaiveBayes` with an unlimited vocabulary: `rawPrediction`
    holds the log score of each class, and `prediction` is the argmax, with ties going to the lowest class index.
    """

    idCol = Setting("a column that is unique and never null", text)
    tokensCol = Setting("the token lists", text, "tokens")
    labelCol = Setting("the class, from 0", text, "label")
    numClasses = Setting(
        "the number of classes, whether or not all occur", positive_integer, 2
    )
    smoothing = Setting("what is added to every count", number, 1.0)

    def _check(self, settings: Settings) -> None:
        if settings.smoothing <= 0:
            raise ValueError("smoothing must be positive")

    def _fit(self, dataset: DataFrame) -> TokenNaiveBayesModel:
        settings = self.settings
        require_columns(
            dataset, [settings.idCol, settings.tokensCol, settings.labelCol]
        )
        class_cols = [f"class{label}" for label in range(settings.numClasses)]
        class_aggs = [
            F.count_if(F.col(settings.labelCol) == label).alias(name)
            for label, name in enumerate(class_cols)
        ]

        num_rows, *class_counts = dataset.agg(F.count("*"), *class_aggs).first()
        if num_rows != sum(class_counts):
            raise ValueError(
                f"labels must be whole numbers from 0 to {settings.numClasses - 1}"
            )
        tokens_df = dataset.select(
            settings.labelCol, F.explode(settings.tokensCol).alias("token")
        )
        counts_df = tokens_df.groupBy(compact_key("token").alias("key")).agg(
            F.count("*").alias("uses"), *class_aggs
        )
        token_lookup = SkewAwareLookup.build(counts_df, ["key"], "uses")
        class_token_counts = token_lookup.table.agg(*map(F.sum, class_cols)).first()

        smoothing = settings.smoothing
        priors = [
            (count + smoothing) / (num_rows + smoothing * len(class_cols))
            for count in class_counts
        ]
        smoothed_totals = [
            (count or 0) + smoothing * max(token_lookup.entries, 1)
            for count in class_token_counts
        ]
        return TokenNaiveBayesModel(settings, token_lookup, priors, smoothed_totals)


class TokenNaiveBayesModel(Model):
    """Fitted naive Bayes model with per-class token counts, priors and smoothed token totals (`masses`)."""

    def __init__(
        self,
        settings: Settings,
        tokens: SkewAwareLookup,
        priors: Sequence[float],
        masses: Sequence[float],
    ) -> None:
        super().__init__()
        self.settings = settings
        self.tokens = tokens
        self.priors = priors
        self.masses = masses

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, ["rawPrediction", "prediction"])
        class_cols = [f"class{label}" for label in range(settings.numClasses)]
        tokens_df = dataset.select(
            settings.idCol, F.explode_outer(settings.tokensCol).alias("token")
        )
        counts_df = self.tokens.attach(
            tokens_df, dict(zip(class_cols, class_cols)), on=[compact_key("token")]
        )
        log_scores = [
            math.log(prior)
            + F.coalesce(
                F.sum(F.log((F.col(name) + settings.smoothing) / smoothed_total)),
                F.lit(0.0),
            )
            for name, prior, smoothed_total in zip(class_cols, self.priors, self.masses)
        ]
        scores_df = counts_df.groupBy(settings.idCol).agg(
            F.array(*log_scores).alias("_scores")
        )
        output_cols = {
            "rawPrediction": array_to_vector(F.col("_scores")),
            "prediction": F.expr(
                "double(array_position(_scores, array_max(_scores)) - 1)"
            ),
        }
        return (
            dataset.join(scores_df, settings.idCol)
            .withColumns(output_cols)
            .drop("_scores")
        )


class MajorityClassifier(Learner):
    """Baseline classifier that predicts the most frequent training label per group. Ties go to the lowest label."""

    groupCol = Setting("the column whose values form the groups", text)
    labelCol = Setting("the numeric label", text, "label")
    fallback = Setting("the prediction for null and unseen groups", number, 0.0)

    def _fit(self, dataset: DataFrame) -> MajorityModel:
        settings = self.settings
        group_col, label_col = require_columns(
            dataset, [settings.groupCol, settings.labelCol]
        )
        label_counts_df = (
            dataset.select(
                compact_key(group_col).alias("key"), F.col(label_col).alias("label")
            )
            .dropna()
            .groupBy("key", "label")
            .count()
        )
        majority_labels_df = label_counts_df.groupBy("key").agg(
            F.sum("count").alias("uses"),
            F.expr("double(min_by(label, struct(-count, label))) AS winner"),
        )
        return MajorityModel(
            settings, SkewAwareLookup.build(majority_labels_df, ["key"], "uses")
        )


class MajorityModel(Model):
    """Fitted baseline model with the most frequent label for each group."""

    def __init__(self, settings: Settings, majority_labels: SkewAwareLookup) -> None:
        super().__init__()
        self.settings = settings
        self.winners = majority_labels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_absent(dataset, ["prediction"])
        predictions_df = self.winners.attach(
            dataset, {"prediction": "winner"}, on=[compact_key(self.settings.groupCol)]
        )
        return predictions_df.fillna({"prediction": self.settings.fallback})
