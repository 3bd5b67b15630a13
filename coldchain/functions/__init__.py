"""Shared column expressions and skew-safe ordered computations."""
