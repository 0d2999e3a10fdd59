"""Streaming jobs that update stored tables as uploads, samples and predictions arrive."""
