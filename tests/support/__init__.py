"""Shared test data and comparison helpers."""
