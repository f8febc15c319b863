"""Distributed ranking, joins and graph algorithms that tolerate key skew."""
