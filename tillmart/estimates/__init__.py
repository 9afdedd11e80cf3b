"""Low-cost approximate aggregates with known error, computed from sketches and samples."""
