"""Structured Streaming jobs: the relay, live reports and the paced load generator."""
