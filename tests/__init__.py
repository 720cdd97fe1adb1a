"""Tests for the tickshelf library."""
