"""Spark jobs that track the monthly share of women in an organisation."""
