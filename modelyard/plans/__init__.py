"""Experiment spec validation, execution, cost tracking and multi-experiment series."""
