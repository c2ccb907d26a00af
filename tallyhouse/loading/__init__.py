"""Load CSV files and typed feeds into the warehouse while enforcing its constraints."""
