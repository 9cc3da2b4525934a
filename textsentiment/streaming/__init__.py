"""Structured Streaming jobs over landing folders of stored API responses.

Every job keeps its progress and state in a checkpoint folder, so a stopped job
resumes where it stopped. File sinks commit each micro-batch exactly once.
"""
