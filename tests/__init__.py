"""Tests for the wardhouse package."""
