"""DataFrame transformations that build the warehouse's bronze, silver and gold datasets."""
