"""Data logic: pure DataFrame-to-DataFrame operators."""
