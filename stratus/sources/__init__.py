"""Table sources, the warehouse of job-maintained tables and the landing store."""
