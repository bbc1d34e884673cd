"""Column expressions shared by the jobs: dates, text and NULL rules."""
