"""Table-level jobs over posts: cleaning, statistics, features, models, requests."""
