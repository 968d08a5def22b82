"""Classifiers that fit many splits and feature subsets in shared passes over the data."""
