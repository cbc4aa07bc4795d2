"""Domain jobs.  Each job takes the folder holding its input tables and returns a DataFrame."""
