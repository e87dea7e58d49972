"""Numeric feature engineering jobs: vector assembly, scaling, imputation, binning, expansion and projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    DCT,
    Binarizer,
    BucketedRandomProjectionLSH,
    Bucketizer,
    Interaction,
    MaxAbsScaler,
    MinMaxScaler,
    PolynomialExpansion,
    QuantileDiscretizer,
    StandardScaler,
    VectorAssembler,
    VectorIndexer,
    VectorSizeHint,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import finite_or_null, is_finite, missing_count
from modelyard.functions.vectors import vector_values
from modelyard.jobs.datasets import (
    MASSES,
    MEASURES,
    SAMPLES,
    load_collision_vectors,
    holdout_splitter,
    load_segment_vectors,
    side,
    table,
    load_url_vectors,
)
from modelyard.jobs.running import resolve_output_dir
from modelyard.operators.columns import WideTableAssembler, filter_finite
from modelyard.operators.fitting import PipelineStage, fit_and_apply, fit_stages
from modelyard.operators.projection import SignedPCA
from modelyard.operators.scaling import GapFiller
from modelyard.operators.sparse import PresenceSelector
from modelyard.params import DEFAULT_SEED
from modelyard.runtime import files
from modelyard.runtime.caching import cached
from modelyard.sources.tables import SparkWriter


def _vector_as_array(vector_col: str) -> Column:
    return vector_to_array(F.col(vector_col)).alias(vector_col)


def prepare_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete segment's 178 sample columns into a feature vector, with its class as the label."""
    segments_df = filter_finite(table(spark, data_dir, "eeg_segments"), SAMPLES)
    return (
        WideTableAssembler(prefix="x")
        .transform(segments_df)
        .select("segment_id", "label", _vector_as_array("features"))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a numeric column, a boolean column and a vector of masses into one feature vector."""
    collisions_df = filter_finite(
        table(spark, data_dir, "collisions"), ["lepton_pt", "jet1_btag", *MASSES]
    )
    stages = [
        VectorAssembler(inputCols=MASSES, outputCol="masses"),
        VectorAssembler(
            inputCols=["lepton_pt", "tagged", "masses"], outputCol="features"
        ),
    ]
    assembled_df = PipelineModel(stages).transform(
        collisions_df.withColumn("tagged", F.col("jet1_btag") > 0)
    )
    return assembled_df.select("collision_id", _vector_as_array("features"))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each sample position to zero mean and unit variance over all complete segments."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    _, scaled_df = fit_and_apply([scaler], load_segment_vectors(spark, data_dir))
    return scaled_df.select("segment_id", _vector_as_array("scaled"))


def scale_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit min-max and max-abs scalers on the training set and apply them to both splits without clipping."""
    collisions_df = load_collision_vectors(spark, data_dir, MEASURES)
    scalers = [
        MinMaxScaler(inputCol="features", outputCol="by_range"),
        MaxAbsScaler(inputCol="features", outputCol="by_magnitude"),
    ]
    train_df, _ = holdout_splitter("collision_id").split(collisions_df)
    scaled_df = fit_stages(scalers, train_df).transform(collisions_df)
    return scaled_df.select(
        "collision_id",
        side("collision_id"),
        _vector_as_array("by_range"),
        _vector_as_array("by_magnitude"),
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's training mean, so that no rows are dropped."""
    collisions_df = table(spark, data_dir, "collisions").withColumn(
        "filled_count", missing_count(*MEASURES)
    )
    train_df, _ = holdout_splitter("collision_id").split(collisions_df)
    imputed_df = GapFiller(inputCols=MEASURES).fit(train_df).transform(collisions_df)
    return imputed_df.select(
        "collision_id", F.array(*MEASURES).alias("features"), "filled_count"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing `jet4_pt` values with the approximate training median, which is robust to outliers."""
    observed = finite_or_null("jet4_pt").alias("observed")
    collisions_df = table(spark, data_dir, "collisions").select(
        "collision_id", observed
    )
    train_df, _ = holdout_splitter("collision_id").split(collisions_df)
    imputer = GapFiller(
        inputCols=["observed"], outputCols=["filled"], strategy="median"
    )
    return imputer.fit(train_df).transform(collisions_df)


def bucketize(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = (1, 5, 20, 100)
) -> DataFrame:
    """Binarize review ratings and bucketize vote counts by ascending bin edges, preserving missing values."""
    splits = [-float("inf"), *edges, float("inf")]
    stages = [
        Binarizer(inputCol="rating", outputCol="liked", threshold=6.0),
        Bucketizer(inputCol="useful_count", outputCol="vote_bucket", splits=splits),
    ]
    binned_df = PipelineModel(stages).transform(table(spark, data_dir, "drug_reviews"))
    liked = F.when(is_finite("rating"), F.col("liked").cast("int"))
    return binned_df.select(
        "review_id", liked.alias("liked"), F.col("vote_bucket").cast("int")
    )


def bucketize_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the `m_bb` mass into approximate deciles."""
    discretizer = QuantileDiscretizer(
        inputCol="m_bb", outputCol="bucket", numBuckets=10, relativeError=1e-4
    )
    _, binned_df = fit_and_apply(
        [discretizer], filter_finite(table(spark, data_dir, "collisions"), ["m_bb"])
    )
    return binned_df.select("collision_id", "m_bb", F.col("bucket").cast("int"))


def build_index_and_slice_stages(
    feature_names: Sequence[str], max_categories: int = 20
) -> list[PipelineStage]:
    """Build stages that validate the vector size, index low-cardinality features and select `feature_names`."""
    return [
        VectorSizeHint(inputCol="features", size=len(MEASURES), handleInvalid="error"),
        VectorIndexer(
            inputCol="features", outputCol="recoded", maxCategories=max_categories
        ),
        VectorSlicer(
            inputCol="recoded",
            outputCol="chosen",
            indices=[MEASURES.index(name) for name in feature_names],
        ),
    ]


def vector_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index low-cardinality features as categorical, then slice the vector to six selected features."""
    stages = build_index_and_slice_stages(
        ["lepton_pt", "jet1_btag", "jet2_btag", "jet3_btag", "jet4_btag", "m_bb"]
    )
    model, sliced_df = fit_and_apply(
        stages, load_collision_vectors(spark, data_dir, MEASURES)
    )
    num_categorical = len(model.stages[1].categoryMaps)
    return sliced_df.select(
        "collision_id",
        _vector_as_array("chosen"),
        F.lit(num_categorical).alias("categorical_slots"),
    )


def expand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree-2 polynomial expansion of three masses and their interaction terms with two energies."""
    mass_cols = ["m_bb", "m_wbb", "m_wwbb"]
    energy_cols = ["lepton_pt", "missing_energy"]
    stages = [
        VectorAssembler(inputCols=mass_cols, outputCol="masses"),
        VectorAssembler(inputCols=energy_cols, outputCol="energies"),
        PolynomialExpansion(inputCol="masses", outputCol="polynomial", degree=2),
        Interaction(inputCols=["energies", "masses"], outputCol="crossed"),
    ]
    expanded_df = PipelineModel(stages).transform(
        filter_finite(table(spark, data_dir, "collisions"), mass_cols + energy_cols)
    )
    return expanded_df.select(
        "collision_id", _vector_as_array("polynomial"), _vector_as_array("crossed")
    )


def project_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Project each complete segment onto the top `k` principal components."""
    _, projected_df = fit_and_apply(
        [SignedPCA(k=k)], load_segment_vectors(spark, data_dir)
    )
    components_df = projected_df.select("segment_id", _vector_as_array("components"))
    return components_df.selectExpr(
        "segment_id", *(f"components[{i}] AS pc{i + 1}" for i in range(k))
    )


def cosine_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete segment's orthonormal DCT coefficients, zeroing out floating-point noise."""
    dct_df = DCT(inputCol="features", outputCol="exact").transform(
        load_segment_vectors(spark, data_dir)
    )
    return dct_df.select("segment_id", _vector_as_array("exact")).selectExpr(
        "segment_id",
        "transform(exact, value -> if(abs(value) < 1e-6, 0D, value)) AS coefficients",
    )


def projection_signatures(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hash each complete segment with 16 random projections (LSH), so that similar segments get similar signatures."""
    lsh = BucketedRandomProjectionLSH(
        inputCol="features",
        outputCol="hashes",
        numHashTables=16,
        bucketLength=10.0,
        seed=seed,
    )
    _, hashed_df = fit_and_apply([lsh], load_segment_vectors(spark, data_dir))
    signature = F.transform(
        "hashes", lambda bucket: vector_values(bucket)[0].cast("bigint")
    )
    return hashed_df.select("segment_id", signature.alias("signature"))


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 50 URL features by chi-square score, and write the dataset reduced to those features."""
    with cached(load_url_vectors(spark, data_dir)) as urls_df:
        selector = PresenceSelector(numTopFeatures=50).fit(urls_df)
        writer = SparkWriter(
            format="parquet",
            location=files.join(resolve_output_dir(spark, output_dir), "selected"),
        )
        writer.write(selector.transform(urls_df).drop("features"))
    selected_df = spark.createDataFrame(selector.chosen)
    return selected_df.selectExpr(
        "slot + 1 AS feature_index", "present AS line_count", "chi_square"
    )
