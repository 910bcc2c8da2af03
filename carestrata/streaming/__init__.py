"""Checkpointed streaming jobs that process all available data and then stop."""
