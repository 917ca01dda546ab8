"""Statistical and machine learning models of load, generation and weather."""
