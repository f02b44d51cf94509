"""Streaming jobs that update tables incrementally as records arrive.

Records can arrive up to a year late and must still be processed, so no job uses a watermark.
Results are independent of arrival order, batch boundaries and the number of restarts.
"""
