"""Predictive models for churn, demand and late delivery, trained with MLlib."""
