"""Scalar column expressions: capture paths and times, JSON values, labels and names."""
