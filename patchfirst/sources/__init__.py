"""Readers for the landing folder and its underlying file system."""
