"""Streaming jobs that update tables incrementally. Results are independent of batch size, arrival order and restarts.

These jobs don't use watermarks: transactions can arrive up to two years late, and late data must not be dropped.
"""
