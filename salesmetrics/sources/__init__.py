"""Readers and writers: stored tables, topic messages, snapshot files and job folders."""
