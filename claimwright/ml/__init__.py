"""Fitted models: price effects, cost prediction, outlier scores and peer groups."""
