"""Final outcome probabilities, from an absorbing Markov chain of observed outcome transitions.

Transitions are counted across all crimes, giving one row per pair of outcome labels. The transition
matrix is squared with self-joins until all paths are absorbed, so the work is logarithmic in the
longest path length. No subtraction is used, so unreachable outcomes have exactly zero probability.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.operators.lifecycle import compute_outcome_spells
from blotter.workspace import keeps_only_result, materialize

_EPSILON = 1e-15


@keeps_only_result
def final_chances(outcomes: DataFrame) -> DataFrame:
    """Return each non-zero ``chance`` of a crime at ``from_outcome`` ending at ``final_outcome``."""
    probability = col("count") / F.sum("count").over(Window.partitionBy("origin"))
    matrix = materialize(
        compute_outcome_spells(outcomes)
        .selectExpr(
            "outcome_type AS origin",
            "coalesce(next_type, outcome_type) AS target",
            "next_type IS NULL AS ended",
        )
        .groupBy("origin", "target", "ended")
        .count()
        .select("origin", "target", "ended", probability.alias("chance"))
    )
    num_states = matrix.select("origin").distinct().count()
    steps = 1
    while (
        steps < num_states
        or not matrix.filter(f"NOT ended AND chance > {_EPSILON}").isEmpty()
    ):
        matrix = materialize(_square_transition_matrix(matrix))
        steps = 2 * steps
    absorbed = matrix.filter("ended")
    return absorbed.selectExpr(
        "origin AS from_outcome", "target AS final_outcome", "chance"
    )


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    """Return transition probabilities over twice as many steps, carrying over absorbed paths."""
    transient = matrix.filter("NOT ended").selectExpr(
        "origin AS start", "target AS origin", "chance AS so_far"
    )
    extended = transient.join(matrix, "origin").selectExpr(
        "start AS origin", "target", "ended", "so_far * chance AS chance"
    )
    paths = (
        matrix.filter("ended")
        .unionByName(extended)
        .groupBy("origin", "target", "ended")
    )
    return paths.agg(F.sum("chance").alias("chance"))
