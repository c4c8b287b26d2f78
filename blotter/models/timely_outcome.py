"""Predicts the probability of a timely outcome from a crime's district and type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.models.holdout import split_by_month
from blotter.models.naive_bayes import NaiveBayes
from blotter.operators.lifecycle import CRIME_COLUMNS, compute_first_outcome_delays
from blotter.workspace import keeps_only_result, materialize

FEATURES = ("reported_by", "crime_type")
TIMELY_MONTHS = 6


def label_crimes(
    incidents: DataFrame, outcomes: DataFrame, max_delay_months: int = TIMELY_MONTHS
) -> DataFrame:
    """Label each distinct dated crime by whether it was ``resolved`` within the given months."""
    resolved = expr(f"(delay <= {max_delay_months}) IS TRUE").alias("resolved")
    return compute_first_outcome_delays(incidents, outcomes).select(
        *CRIME_COLUMNS, resolved
    )


def train(labelled_df: DataFrame, model_path: str) -> None:
    """Train on the output of `label_crimes` and save the model."""
    NaiveBayes.fit(labelled_df, FEATURES, "resolved", model_path)


def score(crimes: DataFrame, model_path: str) -> DataFrame:
    """Add each crime's ``probability`` of a timely outcome using a saved model."""
    model = NaiveBayes.load(crimes.sparkSession, FEATURES, model_path)
    return model.probability(crimes, "true", "probability")


@keeps_only_result
def backtest(labelled_df: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """Train on the `label_crimes` rows before ``cutoff`` and score the remaining rows."""
    train_df, holdout_df = split_by_month(materialize(labelled_df), "resolved", cutoff)
    train(train_df, model_path)
    return score(holdout_df, model_path)
