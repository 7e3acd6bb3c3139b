"""Whole jobs, and entry points that read a folder of raw tables and return a result."""
