"""ETL jobs that load feed records through the raw and clean layers into the warehouse."""
