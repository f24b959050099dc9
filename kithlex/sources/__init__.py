"""Readers and writers for the input tables and text file formats."""
