"""Streaming versions of the daily jobs that process all new data and then stop.

Keys never expire and late data is never dropped, so state is kept in tables instead of using a watermark.
Every micro-batch step is idempotent, so replaying a batch after a restart is safe.
"""
