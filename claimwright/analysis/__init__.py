"""Outlier, cost and exploration queries over the models."""
