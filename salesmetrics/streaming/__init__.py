"""Structured Streaming: the KPI stream and its publisher, JSON publishing, event-time windows."""
