"""Structured Streaming jobs that incrementally update stored tables as files land.

Vendor rows arrive days to months late and none may be dropped, so no watermark can bound the
state. State that grows with the data is therefore kept in stored tables rather than in executor
memory. Each micro-batch reads state only for its own dates and appends only the changed rows.
"""
