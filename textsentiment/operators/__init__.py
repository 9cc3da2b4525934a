"""DataFrame operators: splits, ranking, features, models, metrics and merges."""
