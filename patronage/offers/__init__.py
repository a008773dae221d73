"""Next-best-offer item recommendations for web-shop visitors."""
