"""Tests for greenledger."""
