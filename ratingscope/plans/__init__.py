"""Whole jobs: read the stored tables under a data folder, run the operators, store the results."""
