"""Shared utilities for the LLM operators."""
