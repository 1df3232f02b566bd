"""Streaming pipelines that incrementally update stored tables as files arrive."""
