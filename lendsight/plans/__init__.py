"""End-to-end batch jobs that read input, write tables and are safe to rerun."""
