"""Utilities for writing, replacing and registering tables."""
