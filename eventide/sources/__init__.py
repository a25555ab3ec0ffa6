"""Readers for captured topic tables, live topics and consumer-group commit history."""
