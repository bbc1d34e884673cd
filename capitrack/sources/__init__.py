"""Where data comes from and goes to: stored tables, submission folders, workbooks and sinks."""
