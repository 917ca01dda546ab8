"""General-purpose, skew-resistant DataFrame operators that never send a hot key to one task."""
