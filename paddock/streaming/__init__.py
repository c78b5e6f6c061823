"""Streaming loads of deliveries as they arrive."""
