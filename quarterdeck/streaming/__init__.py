"""Structured Streaming jobs over arriving extract rows.

Streams are cleaned exactly as the batch jobs clean them. Sinks are written with
``foreachBatch`` into one folder per micro-batch (overwritten on replay), so a restart
from the checkpoint never duplicates or loses a batch.
"""
