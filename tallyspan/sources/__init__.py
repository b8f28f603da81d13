"""Readers that parse raw input into typed DataFrames."""
