"""In-depth analyses of customers, revenue, products, sellers, fulfilment and geography."""
