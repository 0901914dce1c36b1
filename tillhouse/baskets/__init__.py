"""Basket and shopper analytics: basket value, basket contents and campaign reach."""
