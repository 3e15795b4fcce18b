"""Readers and writers: the message topic, landed response bodies, and tables."""
