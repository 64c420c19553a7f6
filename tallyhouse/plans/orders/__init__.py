"""Order delivery delays by partner and by reason."""
