"""Readers and writers: stored tables, landed responses, account lists, JDBC and JSON."""
