"""Marketing, customer, page and product reports on top of the core model."""
