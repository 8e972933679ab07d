"""Business reports on typed trips: revenue, demand, routes and refunds."""
