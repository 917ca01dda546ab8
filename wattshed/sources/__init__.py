"""Readers for raw inputs and storage for job outputs."""
