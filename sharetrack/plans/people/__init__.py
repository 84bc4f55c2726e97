"""The people table (one labelled row per person and month) and the datasets derived from it."""
