"""E-commerce order analytics and churn modelling on Apache Spark."""
