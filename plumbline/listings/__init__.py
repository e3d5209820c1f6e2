"""Training data preparation for listings: cleaning, entry form rules, profiling and splitting."""
