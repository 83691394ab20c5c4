"""Tests for `serieslake.streaming`."""
