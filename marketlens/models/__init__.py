"""Sentiment model training, tuning, evaluation and inference, and product clustering."""
