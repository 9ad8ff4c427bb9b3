"""Predictive models for orders, reviews, customers and demand.

Models are trained on data before a cutoff date, so later data can serve as a holdout set.
"""
