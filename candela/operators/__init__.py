"""DataFrame operators: universe, validation, series, features, labels, ranking and models."""
