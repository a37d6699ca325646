"""Structured Streaming jobs that keep the batch jobs' results as data arrives."""
