"""Structured Streaming jobs.

Each `start_...` function takes a streaming DataFrame and a target table, and returns the running query.
When restarted on the same table, it resumes from its checkpoint. No stream uses a watermark, because an
export may arrive weeks late and must still be processed.

The matching `stream_...` function runs the query to completion over an input table and reports on the result.
"""
