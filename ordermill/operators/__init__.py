"""Lazy DataFrame operators over the shop's tables."""
