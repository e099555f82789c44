"""Multi-step batch jobs that keep a warehouse up to date and are safe to rerun after an interruption."""
