"""Structured Streaming jobs that keep profile, label, cluster and metric tables current."""
