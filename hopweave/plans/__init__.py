"""Multi-step jobs that compose operators and read and write tables."""
