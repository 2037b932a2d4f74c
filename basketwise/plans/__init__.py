"""End-to-end jobs that read, transform and write data. Each has one entry point."""
