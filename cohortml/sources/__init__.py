"""Readers and writers: input tables, workbooks, rosters, job output and merged tables."""
