"""Readers for raw harvester output: search pages, file lists, feed pages, listings and downloaded files."""
