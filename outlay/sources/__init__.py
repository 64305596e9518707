"""Readers and writers for the project's datasets and file formats."""
