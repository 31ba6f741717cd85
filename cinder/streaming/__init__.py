"""Streaming jobs and the runners that start, drain and read back streaming queries."""
