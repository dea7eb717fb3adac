"""Streaming jobs that incrementally update stored tables.

Each job owns a folder containing its tables and checkpoint, and resumes when restarted on the
same folder. Results are independent of batch boundaries and arrival order.
"""
