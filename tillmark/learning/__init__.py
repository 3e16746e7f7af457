"""Customer models, trained with Spark ML and evaluated on held-out data."""
