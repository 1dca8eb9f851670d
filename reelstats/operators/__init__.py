"""DataFrame operators: relational helpers, profiling, features, splits, effect models and evaluation."""
