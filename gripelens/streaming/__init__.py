"""Structured Streaming versions of the batch jobs.

Responses can arrive weeks late and must not be dropped, so the streams use no watermark. Results
are independent of arrival order and micro-batch boundaries.
"""
