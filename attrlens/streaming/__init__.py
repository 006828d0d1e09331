"""Structured Streaming jobs: label rows and job states as inputs arrive."""
