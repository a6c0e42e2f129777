"""Streaming query execution and shared stateful operators."""
