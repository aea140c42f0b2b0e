"""Plans that compose the operators: whole-history analytics, the stored warehouse, landing loads."""
