"""Reports on sales, restaurants, customers, dishes and reviews, computed from the raw tables."""
