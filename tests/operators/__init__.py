"""Tests for `serieslake.operators`."""
