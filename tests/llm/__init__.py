"""Tests for the corpus operators. All texts, pages and URLs are synthetic."""
