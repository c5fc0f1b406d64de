"""Business logic as DataFrame transformations for orders, promotions, prices, requests and trades."""
