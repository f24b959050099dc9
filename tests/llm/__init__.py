"""Tests for the LLM training corpus preprocessing operators."""
