"""Model training and scoring on the warehouse tables."""
