"""Peer search, clustering, curve fitting and forecasting on the capacity history."""
