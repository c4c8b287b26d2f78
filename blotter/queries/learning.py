"""Machine learning queries. Those with a training cutoff return later months as a test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.models import timely_outcome
from blotter.models.clusters import cluster_centres
from blotter.models.crime_type import infer_types
from blotter.models.district_map import infer_districts
from blotter.models.forecast import forecast
from blotter.models.linkage import link_copies
from blotter.models.outcome_chain import final_chances
from blotter.queries.inputs import staged_incidents, staged_outcomes, load_staged_tables
from blotter.sources.tables import RAW_INCIDENTS
from blotter.workspace import new_temp_path

# Default train/test cutoff: the first month excluded from training.
CUTOFF = "2023-07"


def final_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final outcome probabilities for each current outcome from observed transitions."""
    return final_chances(staged_outcomes(spark, data_dir))


def crime_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of 40 crime location clusters, for comparison with the districts."""
    return cluster_centres(RAW_INCIDENTS.read(spark, data_dir))


def predict_timely_outcome(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-01",
    last_month: str = "2023-06",
) -> DataFrame:
    """Predict the probability of an outcome within six months for each crime in the month range."""
    incidents, outcomes = load_staged_tables(spark, data_dir)
    crimes = timely_outcome.label_crimes(incidents, outcomes)
    crimes = crimes.filter(col("crime_month") <= last_month)
    return timely_outcome.backtest(
        crimes, cutoff, new_temp_path(spark, "timely-outcome-model")
    )


def infer_missing_district(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the district from coordinates for held-out incidents and those with no district."""
    return infer_districts(RAW_INCIDENTS.read(spark, data_dir), cutoff)


def infer_missing_crime_type(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the crime type for held-out incidents and those with no crime type."""
    model_path = new_temp_path(spark, "crime-type-model")
    return infer_types(RAW_INCIDENTS.read(spark, data_dir), cutoff, model_path)


def forecast_monthly_crimes(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast six months of crime counts per district and crime type, alongside the actuals."""
    return forecast(staged_incidents(spark, data_dir), cutoff)


def link_renumbered_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident rows that likely duplicate another crime under a new or missing id."""
    return link_copies(RAW_INCIDENTS.read(spark, data_dir))
