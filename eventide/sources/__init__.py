"""Readers for landed logs, live topics, console text and the schema registry."""
