"""Gender composition by role."""
