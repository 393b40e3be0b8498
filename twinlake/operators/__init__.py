"""DataFrame-in, DataFrame-out operators: profiling, synthesis, comparison, models
and report lines."""
