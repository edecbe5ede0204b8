"""Structured Streaming versions of the death-feed and export reports."""
