"""Operators that prepare documents as language-model training data."""
