"""DataFrame operators over the film table: cleaning, filters, statistics and recommendations."""
