"""Structured Streaming jobs.

Streams write through replay-safe sinks: a micro-batch's rows go to their own
``batch_id=<n>`` folder, replaced on replay, and progress (offsets, state)
lives in a checkpoint folder, so a stopped or failed job resumes without
losing or double-counting input.
"""
