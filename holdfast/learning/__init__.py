"""Machine learning models for churn, logins, usage patterns and cancellation reasons."""
