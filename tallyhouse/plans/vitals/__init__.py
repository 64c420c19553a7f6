"""Bedside monitor readings and alerts."""
