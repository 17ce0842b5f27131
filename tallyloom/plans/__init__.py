"""Ready queries over a folder of tables, and batch jobs with file entry points."""
