"""Analyses that go beyond the standard reports: trends, adequacy, siting and quick estimates."""
