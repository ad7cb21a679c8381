"""Operators that prepare text corpora and conversations for model training."""
