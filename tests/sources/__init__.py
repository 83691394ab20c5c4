"""Tests for `serieslake.sources`."""
