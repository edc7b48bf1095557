"""Spark pipelines that turn captured sports betting feeds into game, odds and batter analytics."""

__version__ = "0.2.0"
