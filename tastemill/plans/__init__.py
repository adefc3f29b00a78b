"""Multi-step batch jobs that read inputs and write tables."""
