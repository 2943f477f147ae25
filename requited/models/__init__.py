"""Ratings, predictions and segments learned from the swipe history."""
