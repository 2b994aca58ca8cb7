"""Tests for the careratio package."""
