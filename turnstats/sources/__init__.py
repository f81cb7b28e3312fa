"""Readers for the staged inputs: move logs, profile pages and raw CSV extracts."""
