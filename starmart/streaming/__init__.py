"""Structured Streaming jobs that update tables as files arrive, exactly once and with no limit on late data."""
