"""Operators that prepare web documents as language-model training data."""
