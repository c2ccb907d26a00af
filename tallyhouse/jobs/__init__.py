"""Batch jobs that write results: the monthly run, exports and stored marts."""
