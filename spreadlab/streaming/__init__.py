"""Restartable file-stream loads."""
