"""Streaming jobs that incrementally update output tables as feed data arrives.

Rows may arrive days late, duplicated or out of order, and none may be dropped, so no watermarks
are used. Each result matches the output of the batch operator over all rows received so far.
"""
