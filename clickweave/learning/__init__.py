"""Models trained on the core tables, each with support for holdout evaluation."""
