"""Standard reports, headline metrics and dashboard chart tables."""
