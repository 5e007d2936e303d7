"""Triggered streaming jobs: each run processes the new input exactly once, then stops."""
