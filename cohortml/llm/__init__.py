"""Prepare text corpora for language-model training. The rest of the library does not import this.

Operators take and return DataFrames. Several evaluate their input more than once, so the input
must be deterministic, such as a materialized table.
"""
