"""Raw table profiling and data quality checks for business rules that the shop defines but does not enforce."""
