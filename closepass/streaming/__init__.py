"""Structured Streaming jobs over landed records and landing-folder arrivals."""
