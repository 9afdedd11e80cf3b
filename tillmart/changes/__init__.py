"""Apply the order and customer change feeds to stored tables."""
