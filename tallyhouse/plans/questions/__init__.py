"""Queries for the 28 business questions, with their headline metrics and result export.

Column names and labels are in French, as report consumers expect. Results are not rounded, sums and
means ignore nulls, and division by zero returns null.
"""
