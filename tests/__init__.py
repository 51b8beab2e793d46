"""Tests and shared test helpers for the airseries package."""
