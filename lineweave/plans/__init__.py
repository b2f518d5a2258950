"""Distributed execution patterns for handling key skew, long chains and executor loss."""
