"""Structured Streaming jobs: continuous collection and continuous alerting."""
