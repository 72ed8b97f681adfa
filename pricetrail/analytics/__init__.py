"""Reports on prices, promotions, inventory and sales, computed with exact aggregates."""
