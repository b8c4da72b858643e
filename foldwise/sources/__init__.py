"""Readers for input tables and file formats, and versioned storage for job outputs."""
