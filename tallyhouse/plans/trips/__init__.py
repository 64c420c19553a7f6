"""Delivery trips: partner delays, on-time performance and tariffs."""
