"""Structured Streaming jobs over the put log, get requests and arriving tile files."""
