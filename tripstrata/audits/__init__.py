"""Audits that reconcile the layers and report data loss and data quality issues."""
