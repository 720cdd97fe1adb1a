"""Model the probability that a client accepts an offer."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    concat,
    lit,
    when,
    zeroifnull,
)

from tickshelf.functions.numbers import clamp, is_finite, is_positive
from tickshelf.functions.periods import parse_period
from tickshelf.functions.times import time_literal
from tickshelf.jobs.market_data import with_tier
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset

# Markups beyond this magnitude are scaled logarithmically to limit the influence of outliers.
_LINEAR_BPS = 50.0
# Predicted probabilities are clamped to stay at least this far from 0 and 1.
_MIN_PROBABILITY = 1e-4
# Round probabilities to mask floating-point differences caused by task completion order.
_DECIMALS = 6

log = logging.getLogger(__name__)


def learn_offer_acceptance(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    score_from: str = "2023-03",
) -> DataFrame:
    """Train on offers before ``score_from`` and predict ``accept_chance`` for later offers.

    The model is saved to the workspace and reloaded for scoring. Log loss is logged for scored
    offers with a known outcome. If there is no training data, every probability is 0.5.
    """
    in_scoring_period = col("ts") >= time_literal(parse_period(score_from).start)
    offers_df = with_tier(
        read_dataset(spark, data_dir, "price_offers"),
        read_dataset(spark, data_dir, "accounts"),
    )
    training_df = offers_df.filter(~in_scoring_period & col("accepted").isNotNull())
    if training_df.isEmpty():
        scored_df = offers_df.filter(in_scoring_period).withColumn(
            "accept_chance", lit(0.5)
        )
    else:
        model_path = Workspace.open(spark, database).folder(
            f"acceptance_model_{uuid.uuid4().hex}"
        )
        train_acceptance_model(training_df).save(model_path)
        log.info("Saved the acceptance model to %s", model_path)
        scored_df = score_offers(
            PipelineModel.load(model_path), offers_df.filter(in_scoring_period)
        )

    scored_df = checkpoint(scored_df.select("offer_id", "accepted", "accept_chance"))
    log.info(
        "The log loss on the offers from %s on is %s", score_from, log_loss(scored_df)
    )
    return scored_df.drop("accepted")


def train_acceptance_model(offers_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to offers that have a ``tier`` column and a known outcome.

    Each tier, including null, gets its own intercept and slope in addition to the shared
    coefficients. Tiers not seen during training use only the shared coefficients.
    """
    stages = [
        StringIndexer(
            inputCol="tier_name",
            outputCol="tier_no",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCol="tier_no", outputCol="tier_levels"),
        Interaction(inputCols=["tier_levels", "gap"], outputCol="tier_slopes"),
        VectorAssembler(
            inputCols=["common", "tier_levels", "tier_slopes"], outputCol="features"
        ),
        LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4),
    ]
    training_df = offers_df.select(
        *_build_feature_columns(), col("accepted").cast("double").alias("label")
    )
    return Pipeline(stages=stages).fit(training_df)


def score_offers(model: PipelineModel, offers_df: DataFrame) -> DataFrame:
    """Add ``accept_chance``, the predicted acceptance probability, strictly between 0 and 1."""
    probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    return model.transform(offers_df.select("*", *_build_feature_columns())).select(
        *offers_df.columns,
        clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
            "accept_chance"
        ),
    )


def log_loss(scored_df: DataFrame) -> float | None:
    """Return the mean log loss over offers with a known outcome, or None if there are none."""
    probability = col("accept_chance")
    accepted = col("accepted")
    likelihood = when(accepted, probability).when(~accepted, 1 - probability)
    return scored_df.agg(-avg(F.log(likelihood))).first()[0]


def _build_feature_columns() -> list[Column]:
    """Build the tier, markup gap and shared feature columns.

    The gap is our markup minus the competitor's. Where it is unknown, a missing-value indicator
    and our own markup are used instead.
    """

    def apply_asinh_scaling(bps: Column) -> Column:
        return when(is_finite(bps), asinh(bps / _LINEAR_BPS) * _LINEAR_BPS)

    nullable_gap = apply_asinh_scaling(col("markup_bps") - col("rival_bps"))
    gap = zeroifnull(nullable_gap)
    shared_features = array(
        gap,
        nullable_gap.isNull().cast("double"),
        zeroifnull(when(nullable_gap.isNull(), apply_asinh_scaling(col("markup_bps")))),
        zeroifnull(when(is_positive("amount"), F.log("amount"))),
    )
    tier_name = coalesce(concat(lit("tier "), "tier"), lit("no tier"))
    return [
        tier_name.alias("tier_name"),
        gap.alias("gap"),
        array_to_vector(shared_features).alias("common"),
    ]
