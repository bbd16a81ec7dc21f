"""Structured Streaming jobs that incrementally update stored results as students, files and corrections arrive.

Each job has a `start_*` function that returns its running queries and a `read_*` function that reads its
output. Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
