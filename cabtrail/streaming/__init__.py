"""Incremental jobs on Structured Streaming.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder, and writes through a sink that commits each micro-batch
once: a rerun with no new file adds nothing, and a job stopped mid-batch
resumes without loss or repeats.  ``trigger(availableNow=True)`` processes
what has landed and stops, so the same code runs on a schedule or forever.
"""
