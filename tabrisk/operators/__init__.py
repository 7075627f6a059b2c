"""DataFrame operators: versions, quantiles, cleaning, features, splits, exploration,
evaluation metrics, scenarios and models."""
