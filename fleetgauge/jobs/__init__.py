"""Batch jobs. Each takes a `Fleet` and an output directory, writes its results and returns the main one.

Every job can be safely interrupted and rerun with the same arguments.
"""
