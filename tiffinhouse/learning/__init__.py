"""Models trained on warehouse data: review labels, delivery times, cancellations, ratings and demand."""
