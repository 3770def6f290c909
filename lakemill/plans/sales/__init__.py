"""Revenue and customer reports over an order database."""
