"""Regression model that predicts a flight's expected price, used to identify bargains.

Fares behave like a route's base price multiplied by factors for weekday, season, carrier, stops and
booking lead time, which is a linear model of the log price. Feature hashing keeps the model size
fixed and avoids fitting a vocabulary. Ridge regularization makes rare routes fall back on their
destination and origin features, and unseen routes on flight duration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.carriers import normalize_carrier_name
from fareloom.functions.dates import lead_days
from fareloom.operators.grouping import join_group_aggregates, repartition_for_explode
from fareloom.schemas import ROUTE_KEY
from fareloom.session import checkpoint

_FEATURE_TERMS = (
    ("origin",),
    ("destination",),
    ("origin", "destination"),
    ("destination", "direction", "weekday"),
    ("origin", "destination", "direction", "weekday"),
    ("flight_week",),
    ("lead_weeks",),
    ("carrier",),
    ("stops",),
    ("stops", "flying_hours"),
)
_NUM_HASH_FEATURES = 2**16
# Regularization strength, equivalent to a prior of about this many legs with zero effect per term.
_PRIOR_LEG_COUNT = 2.0
# Lead time has little effect on fares beyond this many weeks.
_MAX_LEAD_WEEKS = 8
# Clamp predictions so that the price fits in a 64-bit column.
_LOG_PRICE_RANGE = (0.0, 43.0)


def _with_categorical_features(legs: DataFrame) -> DataFrame:
    lead_weeks = F.floor(lead_days(F.col("flight_date"), F.col("saved_at")) / 7)
    return legs.withColumns(
        {
            "weekday": F.weekday("flight_date"),
            "flight_week": F.weekofyear("flight_date"),
            "lead_weeks": F.greatest(
                F.lit(0), F.least(lead_weeks, F.lit(_MAX_LEAD_WEEKS))
            ),
            "carrier": normalize_carrier_name(F.substring_index("airline", ",", 1)),
            "flying_hours": F.when(F.col("stops") == 0, F.round("duration_hrs")),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    terms = [
        F.concat_ws("|", F.lit(index), *columns)
        for index, columns in enumerate(_FEATURE_TERMS)
    ]
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df.withColumn("terms", F.array(*terms)))


@dataclass(frozen=True)
class FarePriceModel:
    """A trained fare price model."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, legs: DataFrame) -> FarePriceModel | None:
        """Fit the model on legs with a positive price, or return None if there are none.

        The legs are scanned once and pre-aggregated to one weighted row per feature combination,
        so the optimizer's input stays bounded however often the same flights are searched.
        """
        feature_cols = sorted({column for term in _FEATURE_TERMS for column in term})
        training_df = repartition_for_explode(
            _with_categorical_features(legs)
            .groupBy(*feature_cols)
            .agg(F.avg(F.log("price")).alias("label"), F.count("*").alias("weight")),
            *feature_cols,
        )
        training_df = checkpoint(
            _with_features(training_df).select("features", "label", "weight")
        )
        leg_count = training_df.agg(F.sum("weight")).first()[0]
        if leg_count is None:
            return None
        ridge = LinearRegression(
            weightCol="weight",
            regParam=_PRIOR_LEG_COUNT / leg_count,
            standardization=False,
            maxIter=20,
        )
        return cls(ridge.fit(training_df))

    @classmethod
    def load(cls, path: str) -> FarePriceModel:
        """Load a model written by :meth:`save`."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a path that does not exist yet."""
        self.regression.save(path)

    def score(self, legs: DataFrame) -> DataFrame:
        """Add ``predicted_price``. A leg's own price is never used as a feature."""
        lower_bound, upper_bound = map(F.lit, _LOG_PRICE_RANGE)
        predicted_price = F.exp(
            F.greatest(lower_bound, F.least("prediction", upper_bound))
        )
        scored = self.regression.transform(
            _with_features(_with_categorical_features(legs))
        )
        return scored.select(*legs.columns, predicted_price.alias("predicted_price"))


def evaluate_price_mae(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a per-route median training price baseline."""
    median = F.percentile_approx("price", 0.5).alias("median")
    global_median = training.agg(median).scalar()
    joined = join_group_aggregates(
        scored, training.groupBy(*ROUTE_KEY).agg(median), ROUTE_KEY, "left"
    )
    return joined.withColumn("baseline", F.coalesce("median", global_median)).agg(
        F.count("*").alias("test_count"),
        F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("price"))).alias("baseline_error"),
    )
