"""Multi-table plans: preparation, reports and the end-to-end suite."""
