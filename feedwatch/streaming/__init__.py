"""Structured Streaming jobs that keep stored tables up to date.

Unless a job is configured with a horizon, late rows are never dropped and duplicate rows are
counted only once.
"""
