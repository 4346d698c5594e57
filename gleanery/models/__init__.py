"""Models trained on the catalog and logs. Each model's size is bounded by its parameters, not by data volume."""
