"""DataFrame operators: cleaning, baskets, mining, rule ranking and recommendation."""
