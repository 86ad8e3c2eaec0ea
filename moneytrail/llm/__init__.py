"""Operators for building language-model training data: scoring, mixing, search, packing and de-duplication."""
