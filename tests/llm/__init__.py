"""Tests for the corpus operators. All texts, pages and messages are synthetic."""
