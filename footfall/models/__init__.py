"""Visitor and traffic models. Features are built with aggregations, and training runs on Spark."""
