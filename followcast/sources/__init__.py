"""Readers with declared schemas for the raw inputs, and partition-aware sinks."""
