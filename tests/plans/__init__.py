"""Tests for `serieslake.plans`."""
