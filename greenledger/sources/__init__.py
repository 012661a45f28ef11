"""Readers for the raw registers and storage for job outputs."""
