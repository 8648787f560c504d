"""Incremental jobs: Structured Streaming queries and a batch-merge table refresh.

Each streaming job keeps its progress and state under a job folder in the
shared checkpoint root (``checkpoint/``), so a stopped job restarts where it
left off without losing or double counting input; its results go to a sink
folder beside the checkpoint.
"""
