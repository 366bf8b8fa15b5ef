"""Readers of dictionary inputs and writers of job outputs."""
