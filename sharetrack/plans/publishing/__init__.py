"""The monthly pipeline, dashboard publishing and disclosure control."""
