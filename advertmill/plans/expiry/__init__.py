"""Detect and take down published posts whose job has expired."""
