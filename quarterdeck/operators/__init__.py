"""Relational operators over DataFrames: auditing, cleaning, versioning, roll-ups, pacing."""
