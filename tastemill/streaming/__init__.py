"""Structured Streaming jobs that update warehouse tables as rating shards arrive."""
