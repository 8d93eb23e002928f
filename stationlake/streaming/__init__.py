"""Incremental jobs on Structured Streaming: result tables kept current as files arrive."""
