"""Batch jobs over the landed tables, one function per job."""
