"""Vaccine batches: completeness, stability and expiry."""
