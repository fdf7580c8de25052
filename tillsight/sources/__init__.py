"""Readers for till exports, the till feed and the shop's dimension tables."""
