"""Reports on revenue, orders and customers. Each report takes DataFrames and returns a DataFrame."""
