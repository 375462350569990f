"""Column expressions (Column -> Column): text, dates, numbers; one vectorised stemmer."""
