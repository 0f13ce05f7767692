"""Statistical models of demand, late deliveries and revenue."""
