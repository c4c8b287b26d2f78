"""Models trained on historical incidents, fitted and applied with Spark."""
