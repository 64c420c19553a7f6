"""Irrigation water usage by crop."""
