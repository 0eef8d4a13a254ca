"""Column expressions shared by every curation job."""
