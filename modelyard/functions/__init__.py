"""Column expressions, and helpers for the few steps that run on Arrow batches."""
