"""Column expressions: text cleaning, label reading, hashing and splitting."""
