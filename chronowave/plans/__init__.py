"""End-to-end batch jobs that read input, store results and produce a report."""
