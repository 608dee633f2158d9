"""Preparation of language-model training data: cleaning, scoring, mixing and sharding of texts."""
