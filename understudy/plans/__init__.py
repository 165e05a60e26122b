"""Multi-step jobs that read and write data directories."""
