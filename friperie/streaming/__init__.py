"""Structured Streaming jobs that incrementally update tables as files arrive.

Results do not depend on arrival order, batch sizes or restarts: late-arriving rows update the
stored tables instead of being dropped.
"""
