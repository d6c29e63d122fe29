"""Feature scaling, clustering and the health, milk and fertility models."""
