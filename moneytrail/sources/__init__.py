"""Readers for the raw inputs and writers for the built tables."""
