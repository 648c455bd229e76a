"""Operators that turn raw texts, URLs and embeddings into training data for language models."""
