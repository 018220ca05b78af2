"""Reading raw inputs and source tables, and publishing tables safely."""
