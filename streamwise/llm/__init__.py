"""Preparation of training text for language models: tokenization, vector
search, source mixing, exact and near deduplication, language-model scoring,
language identification, quality filtering, sharding and secret scanning."""
