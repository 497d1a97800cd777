"""Structured Streaming jobs that process files as they arrive in a directory.

Each job has a ``start`` function that returns the running query and a ``read`` function that returns its
current result. A job stores its tables and checkpoint in one output directory, and restarting from that
directory preserves exactly-once semantics. No watermarks are used because reviews can arrive years late.
"""
