"""Batch operators over score lines and typed score events."""
