"""Modify stored tables while enforcing schema constraints and maintaining the audit log."""
