"""Tests for the tastemill library."""
