"""Structured Streaming jobs that incrementally update warehouse tables.

Each job produces the same tables regardless of micro-batch boundaries or restarts. None sets a
watermark, because a watermark drops late-arriving rows and these jobs must include them.
"""
