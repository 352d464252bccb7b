"""Reusable DataFrame operators of the directory lake."""
