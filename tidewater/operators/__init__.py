"""Generic DataFrame -> DataFrame operators used by the domain jobs."""
