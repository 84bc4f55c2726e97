"""Area composition and its trends over time."""
