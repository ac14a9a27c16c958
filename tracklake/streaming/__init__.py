"""Structured Streaming jobs that incrementally update tables as responses and exports arrive.

Each job takes a stream and a folder for its tables and checkpoint. Restarting with the same folder resumes
from the checkpoint. Results are independent of batch boundaries and arrival order.
"""
