"""Predictive models for orders and tickets. Training and scoring both run on the executors."""
