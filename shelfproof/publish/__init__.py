"""Publish findings to library systems as per-system tables, a website and exports."""
