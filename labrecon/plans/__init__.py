"""Billing compositions: each function maps DataFrames to a DataFrame and never collects."""
