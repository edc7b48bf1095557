"""Parquet storage and write rules for the games, odds and player_stats tables."""
