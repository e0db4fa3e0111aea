"""Student assessment growth reports on Spark."""
