"""Battery swaps: energy per battery type."""
