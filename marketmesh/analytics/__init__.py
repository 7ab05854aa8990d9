"""Batch reports on traffic, shoppers, sellers, products and data quality."""
