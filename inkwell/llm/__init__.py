"""Operators that turn raw documents, conversations and vectors into language-model training data."""
