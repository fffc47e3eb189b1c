"""Preparing text and embeddings as training data: tokens, duplicates, secrets, toxicity, shards, mixtures."""
