"""Streaming jobs that update stored tables as orders and impressions arrive.

Point-of-sale data can arrive weeks late, so the jobs use no watermarks and never drop late rows.
Results are independent of arrival order, batch boundaries and restarts.
"""
