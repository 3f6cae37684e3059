"""Generic DataFrame operators with no marketplace-specific logic.

Each stays correct and distributed under data skew, where most rows share one key or value.
"""
