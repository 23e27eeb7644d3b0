"""Business analyses of delivery, revenue, buyers and baskets."""
