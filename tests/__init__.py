"""Tests for the tillwise library."""
