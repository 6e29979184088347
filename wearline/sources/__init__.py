"""Reading sensor tables and files, and publishing results."""
