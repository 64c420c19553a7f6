"""Data quality audits of the raw tables that all jobs depend on."""
