"""Warehouse governance reports and dashboard metrics."""
