"""Predicts an incident's crime type from its district, street and outcome category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from blotter.models.holdout import split_by_month
from blotter.models.naive_bayes import NaiveBayes
from blotter.operators.staging import drop_missing_keys
from blotter.workspace import keeps_only_result, materialize

FEATURES = ("reported_by", "street", "street_kind", "last_outcome_category")

_INCIDENT_COLUMNS = [
    "crime_id",
    "crime_month",
    "reported_by",
    "street",
    "last_outcome_category",
    "crime_type",
]


@keeps_only_result
def infer_types(raw_incidents: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """Train on labelled incidents before ``cutoff`` and return the rest with a ``predicted_type``.

    The model is saved to ``model_path``. Returned rows with a known type serve as the test set.
    """
    # The street suffix (e.g. Market) is an extra feature that generalises to unseen street names.
    street_suffix = substring_index("street", " ", -1)
    incidents = materialize(
        drop_missing_keys(raw_incidents).select(_INCIDENT_COLUMNS).distinct()
    )
    train_df, holdout_df = split_by_month(
        incidents.withColumn("street_kind", street_suffix), "crime_type", cutoff
    )
    model = NaiveBayes.fit(train_df, FEATURES, "crime_type", model_path)
    return model.predict(holdout_df, "predicted_type").drop("street_kind")
