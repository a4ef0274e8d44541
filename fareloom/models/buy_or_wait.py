"""Predict whether a market's best fare will be lower at the next search.

Fares fluctuate around a baseline that rises as departure approaches. A fare that is high for its
market or route tends to drop, unless departure is close. A logistic regression combines these
features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import lead_days
from fareloom.operators.grouping import join_group_aggregates
from fareloom.operators.markets import OBSERVATION_KEY
from fareloom.operators.sequences import (
    agg_preceding,
    agg_following,
    sort_within_groups,
)
from fareloom.schemas import MARKET, ROUTE_KEY

UNINFORMATIVE_PRIOR = 0.5

_SCORE_BINS = 1_000


def build_labeled_examples(
    observations_df: DataFrame, cutoff_time: Column
) -> DataFrame:
    """Return each observation with its features (``signs``), label (``dropped``) and label time.

    ``dropped`` and the label time ``decided_at`` are null unless the market has a later
    observation. Features use the market's own history and route averages from before
    ``cutoff_time``, so observations at or after the cutoff have no leakage from future data.
    """
    log_fare = F.log("fare")
    route_weekday_keys = [*ROUTE_KEY, "weekday"]
    timelines = sort_within_groups(
        observations_df.withColumn("weekday", F.weekday("flight_date")),
        MARKET,
        ["saved_at"],
    )
    route_baselines_df = (
        timelines.rows()
        .where(F.col("saved_at") < cutoff_time)
        .groupBy(*route_weekday_keys)
        .agg(F.avg(log_fare).alias("route_level"))
    )
    windowed_df = timelines.with_totals(
        seen=agg_preceding(F.sum, F.lit(1)),
        level_sum=agg_preceding(F.sum, log_fare),
        following=agg_following(F.min, F.struct("saved_at", "fare")),
    ).rows()

    def deviation_from(baseline: Column) -> Column:
        # Bound the deviation with tanh to limit the influence of outliers such as mistake fares.
        return F.coalesce(F.tanh(4 * (log_fare - baseline)), F.lit(0.0))

    days_to_departure = F.greatest(
        lead_days(F.col("flight_date"), F.col("saved_at")), F.lit(0)
    )
    market_deviation = deviation_from(F.col("level_sum") / F.col("seen"))
    features = F.array(
        market_deviation,
        market_deviation / F.coalesce("seen", F.lit(1)),
        deviation_from(F.col("route_level")),
        F.exp(-days_to_departure / 30),
    )
    return join_group_aggregates(
        windowed_df, route_baselines_df, route_weekday_keys, "left"
    ).select(
        *OBSERVATION_KEY,
        "fare",
        features.alias("signs"),
        (F.col("following.fare") < F.col("fare")).alias("dropped"),
        F.col("following.saved_at").alias("decided_at"),
    )


def _with_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector(F.col("signs")))


@dataclass(frozen=True)
class BuyOrWaitModel:
    """A trained classifier that predicts fare drops."""

    classifier: LogisticRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> BuyOrWaitModel | None:
        """Train on labeled rows from :func:`build_labeled_examples`; return None if empty."""
        if examples_df.isEmpty():
            return None
        train_df = _with_features(examples_df).withColumn(
            "label", F.col("dropped").cast("double")
        )
        return cls(
            LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(train_df)
        )

    @classmethod
    def load(cls, path: str) -> BuyOrWaitModel:
        """Load a model written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new path."""
        self.classifier.save(path)

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add ``drop_probability`` to rows from :func:`build_labeled_examples`, labeled or not."""
        probability = vector_to_array(F.col("probability"))[1]
        scored_df = self.classifier.transform(_with_features(examples_df))
        return scored_df.select(
            *examples_df.columns, probability.alias("drop_probability")
        )


def evaluate_auc(scored_df: DataFrame) -> DataFrame:
    """Return the number of labeled examples, the number of fare drops and the ROC AUC."""
    bins_df = scored_df.groupBy(
        F.floor(F.col("drop_probability") * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if("dropped").alias("drops"),
        F.count_if(~F.col("dropped")).alias("holds"),
    )
    # There is one row per score bin, so this unpartitioned window has a bounded size.
    negatives_below = F.sum("holds").over(Window.orderBy("step")) - F.col("holds") / 2
    n_pairs = F.sum("drops").cast("double") * F.sum("holds")
    return bins_df.withColumn("holds_below", negatives_below).agg(
        F.sum(F.col("drops") + F.col("holds")).alias("test_count"),
        F.sum("drops").alias("drop_count"),
        F.try_divide(F.sum(F.col("drops") * F.col("holds_below")), n_pairs).alias(
            "area_under_roc"
        ),
    )
