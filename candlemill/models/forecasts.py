"""Next-day forecasts: fit one model on all instruments before a cutoff and score the remaining days.

Features use only data from strictly earlier days, which avoids look-ahead bias.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    ln,
    log1p,
    weekday,
)

from candlemill.functions.numbers import clamp
from candlemill.model import DAY_KEY
from candlemill.operators.series import (
    MAX_PLAUSIBLE_RETURN,
    compute_daily_returns,
    day_number,
    preceding_window,
    previous_value,
    build_usable_candles,
)
from candlemill.runtime import materialize

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well-defined when features are collinear or classes are separable.
_RIDGE_PENALTY = 1e-3

# Added to the absolute move to avoid log(0), since prices often do not move at all.
_MIN_MOVE = 1e-3


def forecast_volumes(bars: DataFrame, cutoff: date, min_history: int = 5) -> DataFrame:
    """Forecast ``ln(1 + volume)`` from the cutoff onward, alongside a naive last-value forecast."""
    actual = col("actual_log_volume")
    log_bars = ln("bars")
    baseline = avg(actual).over(preceding_window(20))
    features = {
        "last": previous_value(actual),
        "recent": avg(actual).over(preceding_window(5)),
        "month": baseline,
        "lifetime": avg(actual).over(preceding_window()),
        "last_bars": previous_value(log_bars),
        "lifetime_bars": avg(log_bars).over(preceding_window()),
        **{f"weekday_{day}": weekday("trade_date") == day for day in range(1, 6)},
    }
    daily_df = build_usable_candles(bars).withColumn(
        "actual_log_volume", log1p("volume")
    )
    output_columns = [
        *DAY_KEY,
        actual,
        previous_value(actual).alias("naive_log_volume"),
    ]
    examples = _build_examples(
        daily_df, output_columns, actual, features, baseline, min_history
    )
    return _fit_and_score(examples, cutoff, "gaussian", "predicted_log_volume")


def forecast_large_moves(
    bars: DataFrame, cutoff: date, threshold: float = 0.02, min_history: int = 10
) -> DataFrame:
    """Predict the probability that the close moves by more than ``threshold``, from the cutoff onward."""

    def log_trailing_mean(column: str, window_days: int | None) -> Column:
        return ln(avg(column).over(preceding_window(window_days)) + _MIN_MOVE)

    abs_return = F.abs("daily_return")
    log_range = F.abs(ln("high_price") - ln("low_price"))
    daily_df = compute_daily_returns(bars).withColumns(
        {
            "large_move": abs_return > threshold,
            "move": clamp(abs_return, MAX_PLAUSIBLE_RETURN),
            "range": clamp(log_range, MAX_PLAUSIBLE_RETURN),
        }
    )
    label = col("large_move").cast("double")
    baseline = (F.sum(label).over(preceding_window()) + 0.5) / (
        count(label).over(preceding_window()) + 1
    )
    features = {
        "lifetime_odds": ln(baseline / (1 - baseline)),
        "recent_move": log_trailing_mean("move", 3),
        "fortnight_move": log_trailing_mean("move", 10),
        "lifetime_move": log_trailing_mean("move", None),
        "recent_range": log_trailing_mean("range", 3),
        "lifetime_range": log_trailing_mean("range", None),
        "pause": ln(datediff("trade_date", previous_value("trade_date"))),
    }
    examples = _build_examples(
        daily_df, [*DAY_KEY, "large_move"], label, features, baseline, min_history
    )
    return _fit_and_score(examples, cutoff, "binomial", "probability")


def _build_examples(
    daily_df: DataFrame,
    output_columns: list[Column | str],
    label: Column,
    features: Mapping[str, Column],
    baseline: Column,
    min_history: int,
) -> DataFrame:
    """Materialize examples for days with enough history, so training iterations do not rescan the bars."""
    examples = daily_df.select(
        *output_columns,
        label.alias("label"),
        array(*(feature.cast("double") for feature in features.values())).alias(
            "features"
        ),
        baseline.alias("baseline"),
        day_number().alias("day_no"),
    )
    materialized_df = materialize(
        examples.filter(col("day_no") > min_history).drop("day_no")
    )
    return materialized_df.withColumn("features", array_to_vector("features"))


def _fit_and_score(
    examples: DataFrame, cutoff: date, family: str, prediction_column: str
) -> DataFrame:
    is_training = col("trade_date") < lit(cutoff)
    train_df = examples.filter(is_training)
    holdout_df = examples.filter(~is_training)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        estimator = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, predictionCol=prediction_column
        )
        scored_df = estimator.fit(train_df).transform(holdout_df)
    else:
        log.warning(
            "no two outcomes before %s to fit a model on; %s is the running average",
            cutoff,
            prediction_column,
        )
        scored_df = holdout_df.withColumn(prediction_column, col("baseline"))
    return scored_df.drop("label", "features", "baseline")
