"""Readers: stored tables, landed CSV lines, station-feed pages, JDBC."""
