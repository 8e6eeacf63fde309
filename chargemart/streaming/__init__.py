"""Streaming updates to the warehouse from incoming files."""
