"""Next-bar direction model: logistic regression on each symbol's indicators (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import safe_ratio
from barlake.functions.text import day_number

FEATURES = ["daily_return", "volatility", "price_range_pct", "ma_gap", "close_gap"]


def direction_features(indicators: DataFrame) -> DataFrame:
    """Features per bar and the label: 1 when the symbol's next bar closes higher.

    The last bar of each symbol has no next bar, so its label is NULL (it is still scored).
    """
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("close").over(w)
    return indicators.select(
        "symbol", "date", "close", "daily_return", "volatility", "price_range_pct",
        (safe_ratio(F.col("ma_5"), F.col("ma_10")) - 1).alias("ma_gap"),
        (safe_ratio(F.col("close"), F.col("ma_10")) - 1).alias("close_gap"),
        F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("double")).alias("label"))


def train_direction_model(features: DataFrame, train_fraction: float = 0.8, max_iter: int = 50):
    """Fit on the earliest ``train_fraction`` of dates; returns (model, cutoff date).

    A time split keeps later bars out of training, so held-out scores measure forecasting.
    """
    cutoff = features.select(F.percentile_approx(day_number(F.col("date")),
                                                 train_fraction, 10000).alias("c")).first()["c"]
    train = features.where((day_number(F.col("date")) <= cutoff) & F.col("label").isNotNull())
    imputed = [f"{c}_i" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    return pipeline.fit(train), cutoff


def score_direction(model, features: DataFrame, cutoff) -> DataFrame:
    """Probability that the next close rises, for every bar; ``split`` tells train from held-out."""
    scored = model.transform(features.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in FEATURES}))
    split = F.when(day_number(F.col("date")) <= F.lit(cutoff), "train").otherwise("test")
    return scored.select("symbol", "date", vector_to_array("probability")[1].alias("probability_up"),
                         "label", split.alias("split"))
