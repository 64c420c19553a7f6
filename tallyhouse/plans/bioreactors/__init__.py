"""Bioreactor production runs: yield, duration and turnaround."""
