"""Sentiment scoring of review text, and analysis of the words and phrases behind the scores."""
