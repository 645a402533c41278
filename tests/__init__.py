"""Tests for the claimwright library."""
