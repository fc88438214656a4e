"""Streams of catalogue updates."""
