"""Data models and reports, implemented as read-only queries over the warehouse."""
