"""Query plans: the credit-risk marts, reports, pipeline jobs and models."""
