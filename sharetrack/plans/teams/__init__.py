"""Gender composition of teams and relationships between teams."""
