"""Merchant settlements: rankings, exposure and the current-state ledger."""
