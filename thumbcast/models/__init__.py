"""Fitting, tuning, saving and explaining models."""
