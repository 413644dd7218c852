"""Readers for dumps, archives, CSV extracts and file manifests."""
