"""Churn prediction: whether a customer's first order will be their only one."""
