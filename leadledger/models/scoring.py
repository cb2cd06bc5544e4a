"""Predict a lead's payment probability from the features available when it is created."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, get, lit, when

from leadledger.functions.periods import day_of
from leadledger.operators.checkpoints import materialize
from leadledger.operators.joins import scalar_aggregate
from leadledger.schema import POSITION_COLUMN

FEATURES = ("source", "deal_owner_name", "quality", "level_clean")
MODEL_FOLDER = "lead_model"

# Feature hashing keeps the model size fixed regardless of the number of managers or sources.
_NUM_HASH_FEATURES = 1 << 15
# A prior with standard deviation 0.5 on each log-odds effect shrinks rare values towards the mean.
_PRIOR_PRECISION = 4.0
# Further decimal places depend on the order in which Spark sums gradients.
_SCORE_DECIMALS = 6


def lead_scoring(deals: DataFrame, output_dir: str, test_days: int = 90) -> DataFrame:
    """Train on all but the latest ``test_days`` days, save the model and score every deal.

    The split is time-based because the model will score leads newer than its training data. If the
    training set is empty, no model is saved and the scores are null.
    """
    leads = materialize(
        deals.select(
            POSITION_COLUMN, *FEATURES, "is_paid", day_of("created_time").alias("day")
        )
    )
    is_test = datediff(scalar_aggregate(leads, F.max("day")), "day") < test_days
    leads = leads.withColumn("split", when(is_test, "test").otherwise("train"))
    if train(leads.filter("split = 'train'"), output_dir):
        scored = score(leads, output_dir)
    else:
        scored = leads.withColumn("score", lit(None).cast("double"))
    return scored.select(POSITION_COLUMN, "split", "is_paid", "score")


def train(deals: DataFrame, output_dir: str) -> bool:
    """Fit and save a regularised logistic regression of ``is_paid``. Return False on empty input.

    Training uses distinct feature combinations weighted by count. This gives the same model as
    training on individual deals, while each optimiser iteration reads far fewer rows.
    """
    counts = materialize(
        deals.groupBy(*FEATURES, "is_paid").agg(count("*").alias("weight"))
    )
    total_weight = counts.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return False
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
    )
    training_data = hasher.transform(
        counts.withColumn("label", col("is_paid").cast("double"))
    )
    model = PipelineModel([hasher, regression.fit(training_data)])
    model.write().overwrite().save(f"{output_dir}/{MODEL_FOLDER}")
    return True


def score(deals: DataFrame, output_dir: str) -> DataFrame:
    """Add the saved model's payment probability as ``score``. Handles null and unseen values."""
    probability = get(vector_to_array(col("probability")), 1)
    return (
        PipelineModel.load(f"{output_dir}/{MODEL_FOLDER}")
        .transform(deals)
        .withColumn("score", F.round(probability, _SCORE_DECIMALS))
        .drop("features", "rawPrediction", "probability", "prediction")
    )
