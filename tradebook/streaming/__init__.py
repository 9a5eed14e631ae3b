"""Structured Streaming jobs that keep the order, position, volume, ticker and deposit
tables current as export files land. Each uses a checkpoint so a restart resumes
exactly once."""
