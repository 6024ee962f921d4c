"""Readers and writers: raw tables, header CSV, saved JSON documents, JDBC."""
