"""Recommender models and their distributed training."""
