"""Structured Streaming jobs that process files as they arrive.

Each job stores its checkpoint in the warehouse alongside its tables. By default it processes all available
files and returns; the next run resumes from the checkpoint. Late data is never dropped.
"""
