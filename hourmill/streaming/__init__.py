"""Structured Streaming jobs.

Every job takes a stream and an output directory for its table and checkpoint. Without an
``interval`` it processes all available data and returns; with one, such as ``"5 minutes"``, it
keeps running. When restarted with the same directory, it resumes from the checkpoint.
"""
