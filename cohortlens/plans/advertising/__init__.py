"""Advertising analysis for televised finals: 30-second ad costs and viewership."""
