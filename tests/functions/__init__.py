"""Tests for `serieslake.functions`."""
