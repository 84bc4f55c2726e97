"""Applicants and hires: the merged recruitment file and the reports built on it."""
