"""Test suite for kithlex."""
