"""Ride-hailing: loyalty discounts, earnings and the route graph."""
