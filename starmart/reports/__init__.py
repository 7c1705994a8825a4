"""Listening analytics: rankings, audiences, sessions and sketch-based estimates."""
