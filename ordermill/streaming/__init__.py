"""Structured Streaming jobs: continuous intake, status changes and live figures."""
