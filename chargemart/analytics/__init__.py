"""Analyses beyond the standard reports: trends, capacity, users, vehicles and estimates."""
