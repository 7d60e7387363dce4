"""Structured Streaming versions of the order analytics and record cleaning.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted on the same folders resumes where it stopped without losing or
repeating input.
"""
