"""Spending, pay distribution and workforce analyses not covered by the dashboard."""
