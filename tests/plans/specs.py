"""Helpers for building a minimal spec with per-test overrides."""

from __future__ import annotations

from modelyard import Reader


class NumberReader(Reader):
    def read(self, spark):
        return spark.range(0, 100, numPartitions=2).selectExpr(
            "id", "double(id) AS x", "int(id >= 50) AS label"
        )


def component(classname: str, **parameters) -> dict:
    return {"classname": classname, "parameters": parameters}


def make_csv_writer_spec(location: object) -> dict:
    return component(
        "SparkWriter",
        format="csv",
        location=str(location),
        coalesce=1,
        options={"header": True},
    )


def make_tree_spec(**workflow) -> dict:
    return {
        "spark": {},
        "execution": {"storage": "MEMORY_ONLY", "lazily": False},
        "metrics": {},
        "workflow": {
            "reader": component("tests.plans.specs.NumberReader"),
            "transformers": [
                component(
                    "pyspark.ml.feature.VectorAssembler",
                    inputCols=["x"],
                    outputCol="features",
                )
            ],
            "splitter": component("KeyedSplitter", weights=[8, 2], keys=["id"]),
            "preprocessors": [],
            "estimators": [
                component(
                    "org.apache.spark.ml.classification.DecisionTreeClassifier",
                    maxDepth=2,
                )
            ],
            "postprocessors": [],
            "evaluators": {
                "right": component("ClassificationQuality", metricName="accuracy")
            },
            **workflow,
        },
    }
