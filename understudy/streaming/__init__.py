"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, so late data is never dropped. Each can be stopped at any time and
restarted on the same folder without losing or duplicating rows.
"""
