"""Data quality: the check suite that gates the reports, and audits that list row-level violations."""
