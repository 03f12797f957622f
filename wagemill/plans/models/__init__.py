"""Models fitted to payroll records."""
