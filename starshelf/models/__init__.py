"""Estimators and transformers: imputers, encoders, word embeddings and rating models."""

# Default seed for all random operations.
SEED = 102
