"""Report tables for the compensation dashboard: filters, panels and full pages."""
