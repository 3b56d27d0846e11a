"""Statistical models of ratings, cancellations, prices, hosts and revenue."""
