"""Readers for the panel export and its companion tables."""
