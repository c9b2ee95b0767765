"""Dimension-history operators: DataFrame in, DataFrame out, no collect."""
