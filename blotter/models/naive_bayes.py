"""A naive Bayes classifier for categorical string features, stored as a table of counts.

Fitting is a single aggregation. Scoring joins the distinct feature combinations to the labels
observed with each value, so there is no limit on feature or label cardinality. Null is treated as
a regular value, and unseen values contribute no evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    negate,
    product,
    struct,
    when,
    zeroifnull,
)

from blotter.operators.joins import lookup_join
from blotter.workspace import materialize, write_and_reload

# Pseudo-count added to each feature value, distributed across labels according to their priors.
SMOOTHING_ROWS = 50.0

_COUNTS_SCHEMA = "feature string, value string, label string, count bigint"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model holding training counts by ``feature``, ``value`` and ``label``."""

    counts: DataFrame
    features: Sequence[str]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str, path: str
    ) -> "NaiveBayes":
        """Fit the model and save it to ``path``. ``label_col`` must not contain nulls."""
        labelled_df = df.select(*features, col(label_col).cast("string").alias("label"))
        long_df = labelled_df.unpivot("label", features, "feature", "value")
        return cls(
            write_and_reload(
                long_df.groupBy("feature", "value", "label").count(), path
            ),
            features,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, features: Sequence[str], path: str
    ) -> "NaiveBayes":
        return cls(spark.read.schema(_COUNTS_SCHEMA).parquet(path), features)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's most likely label (smallest on ties), or null if the model is empty."""
        priors = self._priors()
        majority_class = priors.orderBy(desc("prior"), "label").first()
        if majority_class is None:
            return df.withColumn(output_col, lit(None).cast("string"))
        # Among labels with no evidence, only the majority class can have the highest score.
        odds = self._odds(df, priors, majority_class.label)
        prediction = min_by("label", struct(negate("odds"), "label")).alias(output_col)
        return self._attach(df, odds.groupBy("combination").agg(prediction))

    def probability(self, df: DataFrame, label: str, output_col: str) -> DataFrame:
        """Add each row's probability of ``label``, or 0 if the label was not seen in training."""
        label_odds = F.sum(when(col("label") == label, col("odds")))
        # The odds of a label with no evidence equal its prior, and the priors sum to 1.
        posterior = (label_odds / (1 + F.sum(col("odds") - col("prior")))).alias(
            output_col
        )
        posteriors = (
            self._odds(df, self._priors(), label).groupBy("combination").agg(posterior)
        )
        clipped = least(zeroifnull(col(output_col)), lit(1.0))
        return self._attach(df, posteriors).withColumn(output_col, clipped)

    def _priors(self) -> DataFrame:
        """Return each ``label`` with its fraction of the training rows as ``prior``."""
        counts = self.counts.filter(col("feature") == self.features[0])
        (total,) = counts.agg(F.sum("count")).first()
        return counts.groupBy("label").agg(
            (F.sum("count") / (total or 1)).alias("prior")
        )

    def _odds(self, df: DataFrame, priors: DataFrame, required_label: str) -> DataFrame:
        """Return odds per ``combination`` for ``required_label`` and each label with evidence."""
        lift = 1 + col("count") / (SMOOTHING_ROWS * col("prior"))
        # Use an array as the join key to make the join null-safe.
        evidence = self.counts.join(priors, "label").select(
            array("feature", "value").alias("clue"),
            "label",
            "prior",
            lift.alias("lift"),
        )
        empty_key = array().cast("array<string>")
        baseline = priors.filter(col("label") == required_label).select(
            empty_key, "*", lit(1.0)
        )
        join_keys = array(
            empty_key, *(array(lit(name), name) for name in self.features)
        )
        combinations = df.select(*self.features).distinct()
        exploded_df = combinations.select(
            array(*self.features).alias("combination"), explode(join_keys).alias("clue")
        )
        return (
            lookup_join(exploded_df, evidence.union(baseline), ["clue"])
            .groupBy("combination", "label", "prior")
            .agg((col("prior") * product("lift")).alias("odds"))
        )

    def _attach(self, df: DataFrame, results: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("combination", array(*self.features))
        return lookup_join(
            keyed_df, materialize(results), ["combination"], "left"
        ).drop("combination")
