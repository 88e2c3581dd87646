"""Structured Streaming jobs: results kept current as inputs land.

Each job reads its input folder as a file stream (oldest files first), keeps
its state as tables in the session's shared output folder and records
progress in a checkpoint beside them, so a stopped job resumes where it
left off without losing or repeating input.
"""
