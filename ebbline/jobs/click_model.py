"""Logistic regression model that predicts clicks on impressions from user and feed features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.jobs.features import filter_clicks_and_impressions
from ebbline.operators.joins import lookup_join
from ebbline.session import materialize

ENTITY_KEYS = ("feed_id", "user_id")
# Smooth click-through rates (CTR) with this many pseudo-impressions at the global rate, so that
# a few clicks cannot produce an extreme value.
PRIOR_IMPRESSIONS = 8
REGULARIZATION = 0.001


def _aggregate_pair_history(actions: DataFrame) -> DataFrame:
    """Aggregate pre-cutoff click and impression counts and the label for each user-feed pair."""
    valid_df = filter_clicks_and_impressions(actions, *ENTITY_KEYS, "arrival_ms")
    first_ms, last_ms = valid_df.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
    cutoff_ms = 0 if first_ms is None else last_ms - (last_ms - first_ms) // 4
    is_click = F.col("is_click")
    is_training = F.col("arrival_ms") < cutoff_ms
    training_impressions = F.count_if(is_training & ~is_click)
    grouped_by_pair = valid_df.distinct().groupBy(*ENTITY_KEYS)
    return grouped_by_pair.agg(
        F.count_if(is_training & is_click).alias("clicks"),
        training_impressions.alias("reveals"),
        ((training_impressions == 0) & F.bool_or(~is_click)).alias("is_new"),
        F.bool_or(is_click).alias("clicked"),
    )


def _with_lift_features(pairs_df: DataFrame, global_ctr: float) -> DataFrame:
    """Add a lift feature per entity key: the log of its smoothed CTR over the global CTR.

    A pair's own actions are excluded (leave-one-out), so training features match those of a pair
    that has no impressions yet.
    """
    features_df = pairs_df
    for entity_key in ENTITY_KEYS:
        sums = [F.sum(name).alias(f"all_{name}") for name in ("clicks", "reveals")]
        totals_df = materialize(pairs_df.groupBy(entity_key).agg(*sums))
        clicks = F.col("all_clicks") - F.col("clicks") + PRIOR_IMPRESSIONS * global_ctr
        impressions = F.col("all_reveals") - F.col("reveals") + PRIOR_IMPRESSIONS
        features_df = (
            lookup_join(features_df, totals_df, [entity_key], "inner")
            .withColumn(f"{entity_key}_lift", F.log(clicks / impressions / global_ctr))
            .drop("all_clicks", "all_reveals")
        )
    return features_df


def _fit_log_odds(features_df: DataFrame) -> Column:
    """Train on pairs with impressions before the cutoff and return the log-odds expression."""
    lifts = [F.col(f"{entity_key}_lift") for entity_key in ENTITY_KEYS]
    training_df = features_df.filter(F.col("reveals") > 0).select(
        array_to_vector(F.array(*lifts)).alias("features"),
        (F.col("clicks") > 0).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_df)
    # Clip weights at zero: a negative weight would rank high-CTR entities lower and can only
    # result from noise.
    terms = [
        lift * max(0.0, float(weight))
        for lift, weight in zip(lifts, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def score_new_showings(actions: DataFrame) -> DataFrame:
    """Train on the first three quarters of the time range and score pairs first shown after that.

    ``clicked`` is the ground-truth label, for evaluation. No data from after the cutoff leaks into
    ``score``.
    """
    pairs_df = materialize(_aggregate_pair_history(actions))
    training_df = pairs_df.filter(F.col("reveals") > 0)
    n_shown, n_clicked = training_df.agg(
        F.count("*"), F.count_if(F.col("clicks") > 0)
    ).first()
    global_ctr = (n_clicked + 1) / (n_shown + 2)

    features_df = _with_lift_features(pairs_df, global_ctr)
    if 0 < n_clicked < n_shown:
        log_odds = _fit_log_odds(features_df)
    else:
        log_odds = F.lit(math.log(global_ctr / (1 - global_ctr)))
    score = 1 / (1 + F.exp(-log_odds))
    return features_df.filter("is_new").select(
        "user_id", "feed_id", "clicked", score.alias("score")
    )
