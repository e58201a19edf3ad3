"""Shared test utilities: synthetic data builders, a reference implementation and assertion helpers."""
