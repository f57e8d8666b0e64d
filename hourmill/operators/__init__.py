"""DataFrame transformations that are independent of the loan schema."""
