"""Structured Streaming jobs that keep an archive's tables up to date as data arrives.

Results are independent of arrival order, batch boundaries and duplicate rows, and late data is never dropped.
"""
